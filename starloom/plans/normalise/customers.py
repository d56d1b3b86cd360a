"""Case-insensitive deduplication and incremental loading of an export's customers."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, isnull

from starloom.functions.text import normalise_text
from starloom.functions.times import timestamp_literal
from starloom.model.operational import CUSTOMERS
from starloom.operators.conform import conform_to_schema
from starloom.operators.numbering import number_rows, rank_keys
from starloom.plans.normalise.candidates import (
    entity_reject_reason,
    entity_versions,
    with_normalised_column_names,
)
from starloom.runtime.parallel import run_concurrently
from starloom.runtime.scratch import materialise
from starloom.sources.store import Store, quarantine_of


def deduplicate_customers_caseless(export: DataFrame) -> DataFrame:
    """Deduplicate customers, ignoring case and trailing spaces.

    Each column takes the minimum of its spelling variants. ``conflict`` flags emails that still
    have multiple versions.
    """
    folded_columns = [
        normalise_text(column).alias(f"folded_{column}") for column in CUSTOMERS.values
    ]
    versions = materialise(
        entity_versions(with_normalised_column_names(export), CUSTOMERS)
        .groupBy(*folded_columns)
        .agg(
            *(F.min(column).alias(column) for column in CUSTOMERS.values),
            count_distinct("customeremail").alias("spellings"),
        )
    )
    ids = rank_keys(
        versions, "folded_customeremail", "customerid", conflict=count("*") > 1
    )
    return versions.join(ids, "folded_customeremail").select(
        "customerid", *CUSTOMERS.values, "spellings", "conflict"
    )


def append_customers(export: DataFrame, store: Store, run_time: datetime) -> DataFrame:
    """Append customers with new emails to the stored table, preserving existing ids.

    Returns the published table, with ``appended`` flagging the new rows.
    """
    draft = store.draft()
    existing = draft[CUSTOMERS.name]
    max_id = existing.agg(F.max("customerid")).first()[0] or 0

    incoming = entity_versions(with_normalised_column_names(export), CUSTOMERS)
    emails = incoming.groupBy("customeremail").agg(
        entity_reject_reason(CUSTOMERS).alias("reason")
    )
    new_emails = emails.join(
        existing.select("customeremail").distinct(), "customeremail", "left_anti"
    )
    # Accepted emails have a null reason and sort first, so they get consecutive ids.
    ids = number_rows(
        new_emails, ["reason", "customeremail"], "customerid", after=max_id
    )
    candidates = incoming.join(ids, "customeremail")
    accepted = candidates.filter(isnull("reason")).drop("reason")
    rejected = candidates.filter(isnotnull("reason")).select(
        *CUSTOMERS.values, "reason"
    )

    defaults = {CUSTOMERS.stamp: timestamp_literal(run_time)}
    run_concurrently(
        store.spark,
        lambda: draft.append(
            CUSTOMERS.name, conform_to_schema(accepted, CUSTOMERS, defaults)
        ),
        lambda: draft.replace(quarantine_of(CUSTOMERS.name), rejected),
    )
    customers = draft.publish()[CUSTOMERS.name]
    return customers.withColumn("appended", col("customerid") > max_id)
