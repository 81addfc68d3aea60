"""Utilities for streaming an extract and processing all available data in micro-batches."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.functions.dates import month_number
from accountlens.functions.hashing import compute_content_digest
from accountlens.session import is_local
from accountlens.sources.extracts import Extracts
from accountlens.sources.folders import is_file, list_names, make_folder
from accountlens.sources.schemas import schema_of
from accountlens.sources.scratch import Scratch, output_folder
from accountlens.sources.tables import Table, staging

# Target number of micro-batches for a backlog. More are used if a batch would exceed MAX_FILES_PER_BATCH.
BATCHES = 3
MAX_FILES_PER_BATCH = 4096

# State is unbounded without a watermark, so keep it on disk in RocksDB. Existing session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchHandler = Callable[[DataFrame, int], None]


class Feed:
    """Streaming source and query runner for one job, with its checkpoint and tables under ``<output>/<name>``.

    On restart, Spark replays an interrupted batch with the same rows and batch ID. Handlers commit under that ID and
    tables skip existing commits, so writes are idempotent and every batch is applied exactly once.
    """

    def __init__(
        self, spark: SparkSession, source: str, output: str | None, name: str
    ) -> None:
        self.spark = spark
        self.extracts = Extracts(spark, source)
        self.folder = f"{output_folder(spark, output)}/{name}"

    def stream(self, table: str, batches: int) -> DataFrame:
        """Read ``table`` as a stream with its declared schema, spreading its files over about ``batches`` batches.

        A directory is streamed in place. A single file cannot span batches, so it is first split into several files.
        """
        path = self.extracts.path(table)
        df = self.extracts[table]
        path, num_files = (
            self._cut(df, batches)
            if is_file(self.spark, path)
            else (path, len(df.inputFiles()))
        )
        files_per_batch = min(math.ceil(num_files / batches) or 1, MAX_FILES_PER_BATCH)
        return (
            self.spark.readStream.schema(schema_of(table))
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(path)
        )

    def run(self, stream: DataFrame, handler: BatchHandler) -> None:
        """Call ``handler`` with each batch of new or updated rows and its ID until all available data is processed.

        Each batch is materialized first. This commits the stream's state even if ``handler`` skips a replayed batch,
        lets it read the rows repeatedly, and enables adaptive query execution for its joins, which stateful streams lack.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with Scratch(self.spark) as scratch:
                handler(scratch.store(batch), batch_id)

        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(availableNow=True)
        )
        # Each state partition has its own RocksDB instance, and Spark's default of 200 is too many for one machine.
        local_settings = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        with _default_settings(
            self.spark,
            STATE_SETTINGS | (local_settings if is_local(self.spark) else {}),
        ):
            query = writer.start(checkpointLocation=f"{self.folder}/checkpoint")
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _cut(self, df: DataFrame, num_splits: int) -> tuple[str, int]:
        """Split each new version of a file once, in row order, and return the glob pattern and count of all part files.

        Versions are identified by content digest, since a replacement may have the same or an earlier modification time.
        """
        splits_table = Table(self.spark, f"{self.folder}/arrivals")
        row_count, digest = compute_content_digest(df)
        marker_name = f"_delivery-{digest}"
        if not splits_table.exists() or marker_name not in list_names(
            self.spark, splits_table.commits()[-1].path
        ):
            with staging(self.spark, splits_table.path) as staging_path:
                df.write.option(
                    "maxRecordsPerFile", math.ceil(row_count / num_splits)
                ).parquet(staging_path)
                make_folder(self.spark, f"{staging_path}/{marker_name}")
                splits_table.publish(staging_path, full=False)
        path_glob = f"{splits_table.path}/commit=*"
        return path_glob, len(
            self.spark.read.schema(df.schema).parquet(path_glob).inputFiles()
        )


def months_within(batch: DataFrame, time_column: str, margin: timedelta) -> list[int]:
    """Return the month numbers within ``margin`` of any ``time_column`` value in ``batch``, for partition pruning."""
    months = F.sequence(
        month_number(F.col(time_column) - margin),
        month_number(F.col(time_column) + margin),
    )
    return [month for (month,) in batch.select(F.explode(months)).distinct().collect()]


@contextmanager
def _default_settings(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
