"""Reports from partial results and the ledger of messages, over loads that overlap and come late."""

from collections import Counter

from pyspark.sql import functions as F

from authtrail.operators.accounts import notification_outbox
from authtrail.operators.delivery import messages_to_send
from authtrail.operators.reports import instant
from authtrail.plans import combined_reports as C
from authtrail.plans.report_jobs import REPORT_AS_OF, audit_rows
from authtrail.plans.report_partials import add_load, reports_from_partials


def rounded(rows):
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)


def direct(log):
    of = lambda c: log.filter(F.col("category") == c)
    out = [("registration", *r) for r in C.registration_report(log, instant(REPORT_AS_OF)).collect()]
    out += [("login", r.section, r.group_key, None, r.n, None) for r in C.login_report(of("LOGIN")).collect()]
    for name, report in (("password_reset", C.password_reset_report(of("PASSWORD_RESET"))), ("verification", C.verification_report(of("VERIFICATION")))):
        out += [(name, c, None, None, None, v if v is None else float(v)) for c, v in report.first().asDict().items()]
    return rounded(out)


def test_partials_equal_direct_reports_after_each_load(spark, sf0001, tmp_path):
    log = audit_rows(spark, sf0001).checkpoint()
    part = F.pmod(F.xxhash64("log_id"), F.lit(4))
    loads = [log.filter(part < 2), log.filter(part.isin(1, 2)), log.filter(part.isin(1, 2)), log.limit(0), log]
    seen = [part < 2, part < 3, part < 3, part < 3, F.lit(True)]
    for load, (rows, known) in enumerate(zip(loads, seen)):
        add_load(rows, f"{tmp_path}/partials", load)
        if load in (1, 3, 4):
            assert rounded(reports_from_partials(spark, f"{tmp_path}/partials", instant(REPORT_AS_OF)).collect()) == direct(log.filter(known))
    add_load(log, f"{tmp_path}/partials", 4)
    assert rounded(reports_from_partials(spark, f"{tmp_path}/partials", instant(REPORT_AS_OF)).collect()) == direct(log)


def test_partials_of_an_empty_log(spark, sf0001, tmp_path):
    log = audit_rows(spark, sf0001).limit(0)
    add_load(log, f"{tmp_path}/partials", 0)
    assert rounded(reports_from_partials(spark, f"{tmp_path}/partials", instant(REPORT_AS_OF)).collect()) == direct(log)


def test_messages_go_out_once(spark, sf0001, tmp_path):
    outbox = notification_outbox(audit_rows(spark, sf0001)).checkpoint()
    half, ledger = outbox.filter(F.pmod(F.xxhash64("log_id"), F.lit(2)) == 0), f"{tmp_path}/sent"
    ids = lambda df: sorted(r.log_id for r in df.collect())
    first = ids(messages_to_send(half, ledger, 1))
    assert first == ids(half) and first
    second = ids(messages_to_send(outbox, ledger, 2))
    assert sorted(first + second) == ids(outbox)
    # The second run is repeated, as after a failure; a third has nothing to send.
    assert ids(messages_to_send(outbox, ledger, 2)) == second
    assert ids(messages_to_send(outbox, ledger, 3)) == []
