"""Helpers shared by the tests."""

import math
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.raw import PRODUCT_COLUMNS, SALES_COLUMNS, STORE_COLUMNS

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def run_sql(statement: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a statement in DuckDB over views of the tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.sql(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
    return connection.sql(statement)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rounding errors can't change which rows are compared."""
    normalised = [
        Fraction(value) if isinstance(value, int | Decimal) else value for value in row
    ]
    exact = [repr(value) for value in normalised if not isinstance(value, float)]
    return exact, [float(f"{value:.7g}") for value in row if isinstance(value, float)]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_same_rows(
    actual: list, expected: list, column_names: list[str] | None = None
) -> None:
    """Assert the rows are equal as multisets, comparing doubles to nine significant digits."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    sorted_rows = [
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_rows):
        if actual_row != expected_row:
            columns = zip(
                column_names or range(len(actual_row)),
                actual_row,
                expected_row,
                strict=True,
            )
            mismatches = {
                name: (a, b) for name, a, b in columns if not _values_equal(a, b)
            }
            assert not mismatches, f"{mismatches} in {actual_row}"


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert the result's columns, types and rows match DuckDB's output for the statement."""
    expected = run_sql(statement, data_dir)
    types = [str(dtype).lower() for dtype in expected.types]
    expected_dtypes = list(
        zip(expected.columns, [_SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in types])
    )
    assert result.dtypes == expected_dtypes, set(result.dtypes) ^ set(expected_dtypes)
    assert_same_rows(result.collect(), expected.fetchall(), result.columns)


def bag(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def make_string_df(
    spark: SparkSession, columns: list[str], rows: list[dict]
) -> DataFrame:
    """Create a DataFrame of string columns, filling missing values with null."""
    schema = pa.schema([(name, pa.string()) for name in columns])
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def raw_sales(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_string_df(spark, SALES_COLUMNS, list(rows))


def raw_products(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_string_df(spark, PRODUCT_COLUMNS, list(rows))


def raw_stores(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_string_df(spark, STORE_COLUMNS, list(rows))


def make_sale(transaction_id: str | None = "T1", **overrides: str | None) -> dict:
    """Build a valid raw sales row with optional column overrides."""
    values = [transaction_id, "C1", "P1", "1", "10.00", "1/5/24", "E1", "Cash", "S1"]
    return dict(zip(SALES_COLUMNS, values)) | overrides


def product(product_id: str | None = "P1", **overrides: str | None) -> dict:
    """Build a valid raw product catalogue row with optional column overrides."""
    return (
        dict(zip(PRODUCT_COLUMNS, [product_id, "Kettle", "Kitchen", "U1", "10.00"]))
        | overrides
    )


def store(store_id: str | None = "S1", **overrides: str | None) -> dict:
    """Build a valid raw store row with optional column overrides."""
    return (
        dict(zip(STORE_COLUMNS, [store_id, "Harbour", "West", "M1", "Manager One"]))
        | overrides
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain()``."""
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the DataFrame's largest output partition."""
    sizes = bag(df.select(F.spark_partition_id()))
    return max(sizes.values()) / sizes.total()


def list_data_files(location: str | Path) -> set[Path]:
    return set(Path(location).rglob("*.parquet"))


def write_csv(path: Path, *lines: str, line_end: str = "\n") -> str:
    """Write the lines to ``path`` and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())
    return str(path.parent)


class Stop(Exception):
    """Raised to simulate a job being killed mid-operation."""
