"""Write a stream to a store with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from starloom.runtime.scratch import scratch_scope
from starloom.runtime.session import session_settings
from starloom.sources.store import Draft, Store

# State has one entry per key and never expires, so keep it on disk with changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamingJob:
    """A streaming DataFrame and the function that applies each micro-batch to the stored tables.

    ``apply`` must fully evaluate each micro-batch, and only once if the stream is stateful.
    """

    stream: DataFrame
    apply: Callable[[DataFrame, Draft], None]

    def start(
        self, store: Store, interval: str | None = None, partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. "1 minute").

        Without an interval, the query processes all available input and then stops.

        Each micro-batch is committed atomically with its batch ID as one version. A batch replayed
        after a restart was therefore either never committed, or is detected and skipped.

        The first run fixes the number of state ``partitions``, which defaults to
        ``spark.sql.shuffle.partitions``. AQE cannot coalesce them, and each one adds a state store
        commit to every micro-batch.
        """
        checkpoint_dir = f"{store.root}/_checkpoint"

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            draft = store.draft()
            stream_id = store.files.read_text(f"{checkpoint_dir}/metadata")
            # A new checkpoint restarts batch IDs at 0, so the same IDs would refer to different rows.
            if draft.state.setdefault("stream_id", stream_id) != stream_id:
                raise RuntimeError(f"{store.root} was written with another checkpoint")
            if batch_id <= draft.state.get("batch_no", -1):
                # Spark only commits its state store when the batch is evaluated, so run a no-op write.
                batch_df.write.format("noop").mode("append").save()
                return
            with scratch_scope(store.spark):
                self.apply(batch_df, draft)
            draft.state["batch_no"] = batch_id
            draft.publish()

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.stream.writeStream.outputMode("update").foreachBatch(commit_batch)
        shuffle_settings = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        with session_settings(store.spark, STATE_SETTINGS | shuffle_settings):
            return writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it.

    ``dropDuplicates`` shuffles all duplicates of a row to one task, whereas partial aggregation
    combines them before the shuffle. Spark records each batch's timestamp, so replays are
    deterministic.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
