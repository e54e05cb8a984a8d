"""A ledger of sent messages, so that each goes out once however often a job runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authtrail.session import work_root
from authtrail.streaming.log_streams import new_rows, write_batch_once


def messages_to_send(outbox: DataFrame, ledger: str, run: int) -> DataFrame:
    """Enter the messages that no earlier run has sent in the ledger as run number ``run``, and return them.

    ``outbox`` has one row per due message, told apart by ``log_id``.  Runs are
    numbered in order.  A run that broke off is repeated under its number: before
    it was entered, nothing had been sent, and afterwards the same messages come
    back, so a mail service that gets ``log_id`` as its key sends none twice.
    """
    # Stored, for the ledger is first asked for the range of ids and then for the ids.
    work_root(outbox.sparkSession)
    due = new_rows(outbox.filter(F.col("log_id").isNotNull()).checkpoint(), ledger, run)
    return write_batch_once(due, ledger, run).withColumn("run", F.lit(run))
