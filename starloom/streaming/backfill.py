"""Replay historical data through a streaming job."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, rand

from starloom.runtime.files import FileSystem
from starloom.runtime.scratch import get_shared_root
from starloom.sources.store import Store, Version
from starloom.streaming.sink import StreamingJob

# Target bytes of stored history per state store partition.
BYTES_PER_PARTITION = 64 << 20


def backfill(
    history: DataFrame,
    build_job: Callable[[DataFrame], StreamingJob],
    store: Store,
    num_batches: int = 3,
) -> Version:
    """Replay all of ``history``, unchanged, through a streaming job in arbitrarily ordered batches.

    The stream stops after each batch and resumes from its checkpoint for the next, as it does
    when a scheduler runs it.
    """
    spark = store.spark
    root = get_shared_root(spark)
    fs = FileSystem(spark, root)
    with fs.temporary_folder(root) as folder:
        staging_dir = f"{folder}/waiting"
        input_dir = f"{folder}/inbox"
        batched = history.withColumn("delivery", floor(rand(seed=0) * num_batches))
        batched.write.partitionBy("delivery").parquet(staging_dir)
        if not (
            batch_dirs := [
                name for name in fs.names(staging_dir) if name.startswith("delivery=")
            ]
        ):
            # Run one empty batch so the job can still create its tables.
            batch_dirs = ["empty"]
            history.write.parquet(f"{staging_dir}/empty")

        _, total_bytes = fs.usage(staging_dir)
        num_partitions = max(
            spark.sparkContext.defaultParallelism, total_bytes // BYTES_PER_PARTITION
        )
        num_partitions = min(
            num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )

        fs.make_folder(input_dir)
        stream = spark.readStream.schema(history.schema).parquet(
            input_dir, recursiveFileLookup=True
        )
        streaming_job = build_job(stream)
        for batch_dir in batch_dirs:
            fs.move(f"{staging_dir}/{batch_dir}", f"{input_dir}/{batch_dir}")
            streaming_job.start(store, partitions=num_partitions).awaitTermination()
    return store.current()
