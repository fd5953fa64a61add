"""Path utilities built on the Hadoop FileSystem API."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and the fully qualified Path for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to an absolute URI for Arrow file systems, which use `s3://` instead of Hadoop's `s3a://`."""
    return (
        resolve_hadoop_path(spark, path)[1]
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )
