"""Plain Parquet table I/O. Input tables are stored in one data folder as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from accesslens import schemas
from accesslens.sources import filesystem


def table_path(data_dir: str, name: str) -> str:
    """Return the file or folder path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a new table and read it back. Fails if the path already exists."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(filesystem.escape_glob(path))
