"""The input tables and their declared schemas. Column names follow the Flemish source data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


@dataclass(frozen=True)
class InputTableSchema:
    """The schema of an input table.

    ``columns`` maps names to types, with the id column first. ``repeats`` means the table may contain duplicate rows.
    """

    columns: dict[str, str]
    shape: str | None = None
    repeats: bool = False

    @property
    def id(self) -> str:
        return next(iter(self.columns))

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.columns if name not in (self.id, self.shape)]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


TABLES = {
    "project_zones": InputTableSchema(
        {"id": "bigint", "naam": "string", "geometry": "binary"}, shape="geometry"
    ),
    "parcels": InputTableSchema(
        {
            "parcel_id": "bigint",
            "capakey": "string",
            "municipality": "bigint",
            "geometry": "binary",
        },
        shape="geometry",
    ),
    "zoning": InputTableSchema(
        {
            "zoning_id": "bigint",
            "hoofdcode": "string",
            "voorschriften": "string",
            "geometry": "binary",
        },
        shape="geometry",
        repeats=True,
    ),
    "buildings": InputTableSchema(
        {
            "building_id": "bigint",
            "municipality": "bigint",
            "building_type": "string",
            "shape": "binary",
        },
        shape="shape",
        repeats=True,
    ),
    "user_accounts": InputTableSchema({"id": "string", "user_name": "string"}),
    "run_requests": InputTableSchema(
        {
            "request_id": "bigint",
            "requested_at": "timestamp_ntz",
            "run_mode": "string",
            "first_name": "string",
            "last_name": "string",
            "project_name": "string",
        }
    ),
    "zone_edits": InputTableSchema(
        {
            "edit_id": "bigint",
            "project_id": "bigint",
            "edited_by": "string",
            "edited_at": "timestamp_ntz",
            "geometry": "binary",
        },
        shape="geometry",
        repeats=True,
    ),
    "building_changes": InputTableSchema(
        {
            "change_id": "bigint",
            "building_id": "bigint",
            "change_kind": "string",
            "changed_at": "timestamp_ntz",
            "received_at": "timestamp_ntz",
            "municipality": "bigint",
            "building_type": "string",
            "shape": "binary",
        },
        shape="shape",
        repeats=True,
    ),
    "parcel_deliveries": InputTableSchema(
        {
            "delivery_id": "bigint",
            "delivered_at": "timestamp_ntz",
            "capakey": "string",
            "municipality": "bigint",
            "retired": "boolean",
            "geometry_text": "string",
        },
        repeats=True,
    ),
    "roads": InputTableSchema(
        {"road_id": "bigint", "municipality": "bigint", "geometry": "binary"},
        shape="geometry",
        repeats=True,
    ),
    "sewers": InputTableSchema(
        {
            "sewer_id": "bigint",
            "downstream_id": "bigint",
            "municipality": "bigint",
            "capacity": "bigint",
            "geometry": "binary",
        },
        shape="geometry",
        repeats=True,
    ),
}

# Feature layers cover the whole territory. ALL_LAYERS adds the project zones.
FEATURE_LAYERS = ("buildings", "zoning", "parcels")
ALL_LAYERS = ("project_zones", *FEATURE_LAYERS)


def require_columns(
    df: DataFrame, expected_types: dict[str, str], table_name: str
) -> None:
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"Table {table_name}: {'; '.join(errors)}")


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Validate and select an input table's declared columns, dropping any extra columns."""
    require_columns(df, TABLES[table_name].columns, table_name)
    return df.select(*TABLES[table_name].columns)
