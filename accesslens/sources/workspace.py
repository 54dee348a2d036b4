"""Working space in the folder that the cluster shares, `spark.checkpoint.dir`."""

import logging
import tempfile

from pyspark.sql import DataFrame, SparkSession

from accesslens.session import settings
from accesslens.sources.filesystem import ManagedFolder
from accesslens.sources.tables import write_table

_log = logging.getLogger(__name__)

# Clean up shuffle files as soon as a table is written instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def session_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="accesslens-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, output: str | None, job_name: str) -> str:
    """Return `output` if set, otherwise a new folder that persists after the application exits."""
    folder = (
        output or ManagedFolder(spark, session_checkpoint_folder(spark), job_name).path
    )
    _log.info("%s writes to %s", job_name, folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a table that lasts until the application exits.

    Unlike a cache, the table survives executor loss and truncates the lineage. It also gives
    Spark accurate size statistics, so it is broadcast in a join only if it is small.
    """
    return RollingTable().store(df)


class RollingTable:
    """A materialized table that an iterative job replaces on each iteration."""

    def __init__(self) -> None:
        self._folder: ManagedFolder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df`, which may depend on the previous version, then delete that version."""
        spark = df.sparkSession
        folder = ManagedFolder(spark, session_checkpoint_folder(spark), "step")
        with settings(spark, _SHUFFLE_CLEANUP_CONF):
            materialized = write_table(df, folder.path)
        folder.remove_on_exit()
        self.free()
        self._folder = folder
        return materialized

    def free(self) -> None:
        """Delete the table. It must not be read afterwards."""
        if self._folder:
            self._folder.remove()
            self._folder = None
