"""Helpers for writing input tables and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from plotsift.operators.layers import usable_shapes
from plotsift.sources.schemas import TABLES
from tests.support.geometry import Shape

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(columns, rows):
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def write_tables(output_dir, tables, on_top_of=None):
    """Write every input table as Parquet. ``tables`` maps table names to row tuples in column order."""
    for name, table in TABLES.items():
        arrow_table = create_arrow_table(table.columns, tables.get(name, []))
        if on_top_of:
            arrow_table = pa.concat_tables(
                [
                    pq.read_table(on_top_of / f"{name}.parquet").cast(
                        arrow_table.schema
                    ),
                    arrow_table,
                ]
            )
        pq.write_table(arrow_table, Path(output_dir) / f"{name}.parquet")
    return str(output_dir)


def frame(spark, schema, rows):
    """Create a DataFrame from tuples. ``schema`` is a DDL string such as ``"id bigint, name string"``."""
    return spark.createDataFrame(
        create_arrow_table(dict(column.split() for column in schema.split(",")), rows),
        schema,
    )


def layer(spark, id_column, wkbs):
    """Create a layer from WKB geometries, with sequential IDs starting at 0."""
    return usable_shapes(
        frame(spark, f"{id_column} bigint, geometry binary", enumerate(wkbs))
    )


def query_duckdb(data_dir, query):
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.execute(query).fetchall()


def assert_rows_match(actual, expected):
    """Assert that the rows match, ignoring order.

    Floats are compared with a tolerance. WKB is compared to an expected ``Shape`` by spatial equality.
    """
    actual = [
        tuple(row)
        for row in (actual.collect() if hasattr(actual, "collect") else actual)
    ]
    expected = [tuple(row) for row in expected]
    geometry_indices = {
        index
        for row in expected
        for index, value in enumerate(row)
        if isinstance(value, Shape)
    }
    actual = [
        tuple(
            Shape.read(value) if index in geometry_indices else value
            for index, value in enumerate(row)
        )
        for row in actual
    ]
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}\nnot {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return (1, tuple(map(_sort_key, value)))
    if isinstance(value, Shape):
        return _sort_key((*value.bounds, value.area, value.length))
    # Offset round numbers from rounding boundaries so that floating-point error does not change the sort order.
    return (
        (0, 0)
        if value is None
        else (
            1,
            round(value + 0.000137, 3) if isinstance(value, (int, float)) else value,
        )
    )


def _values_match(got, wanted):
    if isinstance(wanted, Shape):
        return got.resembles(wanted)
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
