"""Streaming jobs that process incoming export lines and rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when

from starloom.functions.columns import all_not_null
from starloom.functions.money import total
from starloom.functions.times import date_key, parse_timestamp
from starloom.model.staging import EXPORT_ROWS
from starloom.plans.ingest.job import append_parsed_lines
from starloom.runtime.parallel import run_concurrently
from starloom.runtime.scratch import materialise
from starloom.sources.deliveries import parse_lines
from starloom.sources.store import Draft, Version
from starloom.streaming.sink import StreamingJob, deduplicate_stream

LOAD_LOG = "load_log"
PAYMENTS = "payments"


def import_lines(lines: DataFrame) -> StreamingJob:
    """Append valid records to the staging table, quarantine invalid lines and log per-file metrics.

    ``lines`` has ``file_name`` and ``line_text``, as returned by ``sources.deliveries.stream_lines``.
    """

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        parsed = materialise(batch)
        is_accepted = ~col("skipped") & isnull("reason")
        log_entries = parsed.groupBy("file_name").agg(
            count_if("skipped").alias("skipped"),
            count("reason").alias("rejected"),
            count_if(is_accepted).alias("accepted"),
            total(when(is_accepted, col("payment_amount"))).alias("payment_total"),
        )
        run_concurrently(
            draft.store.spark,
            lambda: append_parsed_lines(parsed, draft),
            lambda: draft.append(LOAD_LOG, log_entries),
        )

    return StreamingJob(parse_lines(lines, EXPORT_ROWS), process_batch)


def load_log(version: Version) -> DataFrame:
    """Aggregate the load log by file. The stored log has one entry per file and batch."""
    sums = [
        F.sum(outcome).alias(outcome) for outcome in ("skipped", "rejected", "accepted")
    ]
    entries_by_file = version[LOAD_LOG].groupBy("file_name")
    return entries_by_file.agg(*sums, total("payment_total").alias("payment_total"))


def extract_payments(export: DataFrame) -> StreamingJob:
    """Deduplicate and append payments, no matter how often or how late duplicates arrive."""
    payment_rows = export.filter(all_not_null("payment_date"))
    payments = deduplicate_stream(
        payment_rows.select(
            "session_id", "payment_date", "payment_amount", "payment_status"
        )
    )
    with_date_key = payments.withColumn(
        "payment_date_key", date_key(parse_timestamp("payment_date"))
    )
    return StreamingJob(
        with_date_key, lambda batch, draft: draft.append(PAYMENTS, batch)
    )
