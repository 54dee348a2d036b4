"""Test data builders and result assertions. All log lines here are synthetic."""

from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from accesslens import schemas
from accesslens.operators.parsing import parse_valid
from accesslens.sql_specs import expand_includes

MONDAY = datetime(2024, 3, 4)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def timestamp_at(seconds: float) -> datetime:
    """Return the naive UTC timestamp `seconds` after the start of MONDAY."""
    return MONDAY + timedelta(seconds=seconds)


def line(
    resource="/", status=200, at=0, host="h", method="GET", size="1", tail=""
) -> str:
    """Build an access log line. `at` is either seconds after MONDAY or a raw timestamp string."""
    time_raw = (
        at
        if isinstance(at, str)
        else timestamp_at(at).strftime("%d/%b/%Y:%H:%M:%S +0000")
    )
    return f'{host} - - [{time_raw}] "{method} {resource} HTTP/1.1" {status:03d} {size}{tail}'


def make_raw_record(
    offset: int, text: str | None, at: float = 0, topic="rawLogs", partition=0
) -> tuple:
    """Build a raw stream record with an arrival time `at` seconds after MONDAY."""
    return (
        offset,
        topic,
        partition,
        timestamp_at(at),
        None,
        None if text is None else text.encode(),
    )


def _arrow_table(data: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in data], schema
    )


def make_df(spark: SparkSession, data: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema, treating naive timestamps as UTC."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        _arrow_table(data, to_arrow_schema(spark_schema)), spark_schema
    )


def make_lines_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of lines from a single log file, with line IDs starting at 1."""
    records = [(line_id, "web/log", text) for line_id, text in enumerate(lines, 1)]
    return make_df(spark, records, schemas.LOG_LINES)


def make_requests_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    return parse_valid(make_lines_df(spark, lines))


def write_parquet(path: Path, data: Iterable[Sequence], schema: str) -> None:
    columns = [column.split() for column in schema.split(", ")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(data, arrow_schema), path)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in schemas.TABLES.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def _sort_rows(data: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, ignoring float columns as their values may differ slightly."""
    data = list(data)
    float_cols = {
        index
        for row in data
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list[tuple]:
        return [
            (value is not None, value)
            for index, value in enumerate(row)
            if index not in float_cols
        ]

    return sorted(data, key=sort_key)


def _normalise_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    collected = df.select(*(columns or df.columns)).collect()
    return _sort_rows(
        tuple(_normalise_value(value) for value in row) for row in collected
    )


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in `data_dir` and return column names and sorted rows."""
    connection = duckdb.connect()
    for name in schemas.TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    result = connection.sql(expand_includes(query))
    return list(result.columns), _sort_rows(result.fetchall())


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    return run_sql(data_dir, query)[1]


def assert_matches_sql(df: DataFrame, data_dir: str, spec_name: str) -> None:
    """Assert that `df` matches the result of the reference query in `<spec_name>.sql`."""
    columns, expected = run_sql(data_dir, "SELECT * FROM {{" + spec_name + "}}")
    assert expected, "the input gives this job nothing to find"
    assert df.columns == columns
    actual = rows(df)
    for actual_row, expected_row in zip(actual, expected):
        approx_row = [
            pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert (
            list(actual_row) == approx_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including operator details."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def crash_once_after_batch(
    monkeypatch: pytest.MonkeyPatch, crash_batch_id: int
) -> None:
    """Inject a one-time failure after the given batch is processed but before Spark commits it."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    pending = {crash_batch_id}

    def patched_foreach_batch(writer, handler):
        def handle_and_crash(batch_df, batch_id):
            handler(batch_df, batch_id)
            if batch_id in pending:
                pending.clear()
                raise RuntimeError("made-up crash")

        return original_foreach_batch(writer, handle_and_crash)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)
