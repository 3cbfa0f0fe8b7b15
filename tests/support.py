"""Helpers for building small hit logs and comparing results. All IP addresses, user agents and sites are synthetic."""

import csv
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from importlib import import_module
from pathlib import Path
from pkgutil import iter_modules
from urllib.parse import quote

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickledger import queries
from clickledger.queries.expected import load_expected_sql, with_shared_ctes
from clickledger.schema import OPTIONAL_COLUMNS, REQUIRED_COLUMNS

EPOCH = datetime(1970, 1, 1)

HIT_SCHEMA = pa.schema(
    [
        ("hit_seq", pa.int64()),
        *((name, pa.string()) for name in (*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS)),
        ("received_at", pa.timestamp("us")),
    ]
)

VERDICT_SCHEMA = "review_id BIGINT, ip STRING, user_agent STRING, is_bot BOOLEAN, reviewed_at TIMESTAMP_NTZ"

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def get_data_dir(scale_factor: str) -> str:
    """Return the directory of the shared test tables for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def hit(time=1, *, who="v", search=None, engine="e.test", buy=None, **fields) -> dict:
    """Build a hit for visitor ``who``, with an optional search keyword (``search``) and purchase amount (``buy``)."""
    timestamp = EPOCH + timedelta(
        seconds=time if isinstance(time, int) and abs(time) < 2**33 else 0
    )
    return {
        "hit_time_gmt": None if time is None else str(time),
        "date_time": str(timestamp),
        "user_agent": "agent",
        "ip": who,
        "event_list": "" if buy is None else "1",
        "product_list": "" if buy is None else f"Audio;Player;1;{buy};",
        "referrer": "" if search is None else f"http://{engine}/?q={quote(search)}",
        "received_at": timestamp,
        **fields,
    }


def make_hit_table(hits: Iterable[dict]) -> pa.Table:
    """Build an Arrow table of hits, assigning ``hit_seq`` in input order unless a hit already has one."""
    return pa.Table.from_pylist(
        [{"hit_seq": seq, **row} for seq, row in enumerate(hits, 1)], HIT_SCHEMA
    )


def make_hits_df(spark: SparkSession, hits: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_hit_table(hits))


def write_hit_file(
    path: Path, hits: Iterable[dict], columns=REQUIRED_COLUMNS, line_end: str = "\n"
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(
            file,
            columns,
            delimiter="\t",
            lineterminator=line_end,
            extrasaction="ignore",
        )
        writer.writeheader()
        writer.writerows(hits)
    return str(path)


def find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """Look up a query function by name in the query module that defines it."""
    modules = (
        import_module(info.name)
        for info in iter_modules(queries.__path__, f"{queries.__name__}.")
    )
    functions = ((module, getattr(module, name, None)) for module in modules)
    return next(
        function
        for module, function in functions
        if getattr(function, "__module__", "") == module.__name__
    )


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def query_duckdb(data_dir: str | Path, statement: str) -> list[tuple]:
    """Run a statement in DuckDB and return its rows. It may reference the shared CTEs in ``sql/terms``."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_shared_ctes(statement)).fetchall()


def assert_same_rows(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding error."""

    def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
        normalized = [
            tuple(
                float(value) if isinstance(value, Decimal) else value for value in row
            )
            for row in rows
        ]
        return sorted(
            normalized,
            key=lambda row: (
                [repr(v) for v in row if not isinstance(v, float)],
                repr(row),
            ),
        )

    def values_match(a, b) -> bool:
        both_doubles = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) if both_doubles else a == b
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(spark: SparkSession, name: str, data_dir: str | Path) -> None:
    """Assert that the query's schema and rows match those of its DuckDB reference SQL."""
    actual_df = find_query(name)(spark, str(data_dir))
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(load_expected_sql(name))
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(actual_df.collect(), expected.fetchall())


@contextmanager
def configured(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan, which is final once the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()
