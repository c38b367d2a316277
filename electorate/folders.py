"""Directory utilities for any Hadoop-compatible file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates ``_SUCCESS`` for ``is_complete``, overriding cluster defaults."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` contains the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{directory}/_SUCCESS")


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a directory. The path must exist."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.getFileStatus(path).isDirectory()


def list_folder(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it doesn't exist."""
    file_system, path = _get_fs_and_path(spark, directory)
    if not file_system.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in file_system.listStatus(path))


def qualify_path(spark: SparkSession, location: str) -> str:
    """Resolve ``location`` to a fully qualified URI, as Spark's readers and writers do."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create ``directory`` and its parents if they don't exist."""
    file_system, path = _get_fs_and_path(spark, directory)
    file_system.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory to ``target``, which must not already exist."""
    file_system, path = _get_fs_and_path(spark, target)
    file_system.mkdirs(path.getParent())
    if file_system.exists(path) or not file_system.rename(
        _get_fs_and_path(spark, source)[1], path
    ):
        raise OSError(f"Could not move {source} to {target}")


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for ``location``; PySpark has no public API for this."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
