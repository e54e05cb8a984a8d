"""Operators that look at their input several times compute it once; all rows are made up."""

import datetime as dt

from authtrail.operators.delivery import messages_to_send
from authtrail.operators.scoring import account_anomaly_scores, login_failure_examples


def counting(rows):
    """The rows, and a counter of how often one of them was computed."""
    seen = rows.sparkSession.sparkContext.accumulator(0)

    def passed(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(passed, rows.schema), seen


def made_up_log(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(f"id{k:03}", f"u{k % 7}@example.com", "LOGIN", "ATTEMPT", start + dt.timedelta(hours=k), k % 3 + 1, "True" if k % 2 else "False") for k in range(60)]
    return spark.createDataFrame(rows, "log_id string, email_id string, category string, action string, ts timestamp, attempt_number int, status string")


def test_anomaly_scores_compute_the_log_once(spark):
    logs, seen = counting(made_up_log(spark))
    assert account_anomaly_scores(logs).count() > 0 and seen.value == 60


def test_login_examples_compute_the_log_once(spark):
    logs, seen = counting(made_up_log(spark))
    assert login_failure_examples(logs).count() == 60 and seen.value == 60


def test_messages_are_computed_once_a_run(spark, tmp_path):
    outbox, seen = counting(made_up_log(spark).select("log_id", "email_id"))
    sent = [messages_to_send(outbox, f"{tmp_path}/sent", run).count() for run in (1, 2)]
    assert sent == [60, 0] and seen.value == 120
