"""Hadoop FileSystem helpers that work on any storage Spark is configured for."""

import re
import uuid

from pyspark.sql import SparkSession

GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return GLOB_CHARACTERS.sub(lambda match: "\\" + match.group(), path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without the URI scheme and authority."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, which resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or [])


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


class ManagedFolder:
    """A uniquely named folder for Spark output. The library never deletes any other folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str, suffix: str = ""):
        self.name = f"{prefix}_{uuid.uuid4().hex}{suffix}"
        self.path = f"{parent}/{self.name}"
        self._storage, self._location = _resolve_hadoop_path(spark, self.path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._storage.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion on application exit. It must already exist."""
        self._storage.deleteOnExit(self._location)
