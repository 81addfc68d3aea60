"""Store intermediate results in the cluster's shared directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from accountlens.session import is_local
from accountlens.sources.folders import resolve_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, use a temporary one in local mode and raise otherwise."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    temp_dir = f"file://{tempfile.mkdtemp(prefix='accountlens-')}"
    file_system, hadoop_path = resolve_path(spark, temp_dir)
    file_system.deleteOnExit(hadoop_path)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


class Scratch:
    """A uniquely named temporary directory under the shared checkpoint directory.

    It is deleted when the application or enclosing ``scratch_scope`` ends, or on exit if used as a context manager.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.path = f"{shared_folder(spark)}/accountlens-{uuid.uuid4().hex}"
        self._file_system, self._made = resolve_path(spark, self.path)
        self._file_system.mkdirs(self._made)
        self._file_system.deleteOnExit(self._made)
        if scope := _scope.get():
            scope.callback(self.discard)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.discard()

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to this directory as Parquet and return a DataFrame backed by the written files."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def everything(self, template_df: DataFrame) -> DataFrame:
        """Read all data stored in this directory so far, which must match the schema of ``template_df``."""
        return self.spark.read.schema(template_df.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def discard(self) -> None:
        """Delete the directory immediately. DataFrames backed by it must not be read afterwards."""
        self._file_system.delete(self._made, True)
        self._file_system.cancelDeleteOnExit(self._made)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so that they do not accumulate in a long-running session.

    Results created in the block must be written or collected before it exits.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Truncate the lineage of a reused DataFrame by writing it to scratch storage and reading it back.

    Unlike a cache, the written table survives executor loss, supports column pruning for each reader,
    and gives Spark an accurate size for broadcast join decisions.
    """
    return Scratch(df.sparkSession).store(df)


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output``, or a scratch directory for a trial run with no output path."""
    return output or Scratch(spark).path
