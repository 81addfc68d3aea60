"""File and directory helpers that use the same Hadoop file system as Spark for a given path."""

from collections.abc import Iterable

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def atomic_rename(spark: SparkSession, source: str, target: str) -> None:
    """Atomically rename the fully written directory ``source`` to ``target``, which must not exist."""
    file_system, source_path = resolve_path(spark, source)
    _, target_path = resolve_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(
            f"{target} exists already; is another run writing to the same table?"
        )
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and any missing parent directories."""
    file_system, hadoop_path = resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def parquet_has_columns(
    spark: SparkSession, file_uri: str, columns: Iterable[str]
) -> bool:
    """Return whether the Parquet file's footer lists all ``columns``. Unlike schema inference, this runs no Spark job."""
    hadoop_path = _jvm_class(spark, "org.apache.hadoop.fs.Path")(
        _jvm_class(spark, "java.net.URI")(file_uri)
    )
    reader = _jvm_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    schema = (
        reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
        .getFileMetaData()
        .getSchema()
    )
    return all(map(schema.containsField, columns))


def _jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)
