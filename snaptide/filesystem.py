"""File operations missing from the DataFrame API, for any Hadoop file system the session can access."""

import re
import secrets

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def get_write_options() -> dict[str, str]:
    """Return the Hadoop options for a single write."""
    return {
        # Writes share a staging directory by default, so one could commit files left behind by a killed job.
        "mapreduce.job.application.attempt.id": str(1 + secrets.randbelow(2**30)),
        # Disable .crc checksum files on the local file system. Other file systems are not affected.
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }


def get_listing_config(spark: SparkSession) -> dict[str, str]:
    """Return settings that list files with one task per core, not per directory, and ignore streaming sink metadata."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.streaming.fileStreamSink.ignoreMetadata": "true",
    }


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``, using the session's credentials."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def mounted_path(spark: SparkSession, location: str) -> str | None:
    """Return the local path for ``location``, or None if it is on another file system, such as an object store."""
    file_system, path = resolve_path(spark, location)
    uri = file_system.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, pattern: str) -> bool:
    """Check whether a path or glob pattern matches anything. Errors other than a missing path are raised."""
    file_system, path = resolve_path(spark, pattern)
    return bool(file_system.globStatus(path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full paths of the files or directories that match a glob pattern."""
    file_system, path = resolve_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def is_plain_name(name: str) -> bool:
    """Check whether a name can be used unescaped in both glob patterns and partition directory names."""
    return bool(re.fullmatch(r"[\w .()-]+", name, re.ASCII))


def get_file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return sizes in bytes, keyed by name, for the entries of a single directory that match a glob pattern."""
    file_system, path = resolve_path(spark, pattern)
    return {
        status.getPath().getName(): status.getLen()
        for status in file_system.globStatus(path) or ()
    }


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``, without transferring the list out of the JVM."""
    spark = df.sparkSession
    uris = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


def make_directory(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = resolve_path(spark, location)
    file_system.mkdirs(path)


def rename_path(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raise ``OSError`` if the target exists or the rename fails."""
    file_system, source_path = resolve_path(spark, source)
    _, target_path = resolve_path(spark, target)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Could not move {source} to {target}.")
