"""File utilities for any Hadoop-compatible file system that Spark can access."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without the URI scheme and host."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def write_committed_parquet(
    df: DataFrame, folder: str, partition_by: str | None = None
) -> None:
    """Write ``df`` to a new Parquet folder, adding a ``_SUCCESS`` marker on commit."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(folder, partitionBy=partition_by)


def list_committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """List the folders matching ``pattern`` that :func:`write_committed_parquet` has committed."""
    return [
        marker.rpartition("/")[0] for marker in glob_paths(spark, f"{pattern}/_SUCCESS")
    ]


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a new file by writing and renaming a temporary file, so that readers never see a partial write."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)
