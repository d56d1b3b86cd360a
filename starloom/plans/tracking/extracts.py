"""Incremental extracts that use a table's audit timestamp as a high watermark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from starloom.model.table import OperationalTable
from starloom.operators.frames import union_all
from starloom.sources.store import Store

_LAST_EXTRACT_KEYS = "keys_at_last_pull"


def extract_incremental(
    df: DataFrame, table: OperationalTable, store: Store
) -> DataFrame:
    """Store and return the changes since the last extract, with ``action`` set to upsert or delete.

    The first extract includes every row; later ones include rows modified after the stored
    watermark. Deletes leave no timestamp, so they are detected by comparing keys. The extract and
    its watermark are published together.
    """
    draft = store.draft()
    key = list(table.primary_key)
    previous_keys = draft.get(_LAST_EXTRACT_KEYS)
    modified_at = col(table.stamp)
    watermark = lit(draft.state.get("mark")).cast("timestamp_ntz")
    draft.replace(_LAST_EXTRACT_KEYS, df.select(*key))

    extracted = df.withColumn("action", lit("upsert"))
    if previous_keys is not None:
        is_modified = (
            modified_at.isNotNull()
            if draft.state["mark"] is None
            else modified_at > watermark
        )
        deletes = previous_keys.join(
            draft[_LAST_EXTRACT_KEYS], key, "left_anti"
        ).withColumn("action", lit("delete"))
        extracted = union_all([extracted.filter(is_modified), deletes])
    name = f"pull_{draft.number}"
    draft.replace(name, extracted)
    (draft.state["mark"],) = (
        draft[name].agg(greatest(F.max(modified_at), watermark).cast("string")).first()
    )
    return draft.publish()[name]
