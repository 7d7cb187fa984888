"""Resolve the user and project of each run request from user-entered names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotsift.functions import text
from plotsift.operators.rows import join_lookup
from plotsift.rules import ANALYZE_MODE, INPUT_MODE, USER_PREFIX
from plotsift.sources.inputs import Inputs


def normalize_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({name: text.normalize_text(name) for name in columns})


def format_user_names(
    df: DataFrame,
    first_name_col: str = "first_name",
    last_name_col: str = "last_name",
    prefix: str = USER_PREFIX,
) -> DataFrame:
    return df.withColumn(
        "user_name", text.user_name(first_name_col, last_name_col, prefix)
    )


def user_id_by_name(users: DataFrame, names: DataFrame) -> DataFrame:
    """Add the lowest ``user_id`` that exactly matches each row's ``user_name``, or null if there is no match."""
    return join_lookup(
        names, users.groupBy("user_name").agg(F.min("id").alias("user_id")), "user_name"
    )


def project_id_by_name(zones: DataFrame, names: DataFrame) -> DataFrame:
    """Add the lowest ``project_id`` that exactly matches each row's ``project_name``, or null if there is no match."""
    projects = zones.groupBy(F.col("naam").alias("project_name")).agg(
        F.min("id").alias("project_id")
    )
    return join_lookup(names, projects, "project_name")


def resolve_callers(
    requests: DataFrame, users: DataFrame, prefix: str = USER_PREFIX
) -> DataFrame:
    """Normalize ``run_mode``, ``first_name`` and ``last_name``, and add ``user_name``, ``user_id`` and ``outcome``.

    The outcome is ``unknown_user``, ``invalid_mode``, or the requested run mode if the request is valid.
    """
    normalized = format_user_names(
        normalize_names(requests, ["run_mode", "first_name", "last_name"]),
        prefix=prefix,
    )
    outcome = (
        F.when(F.col("user_id").isNull(), "unknown_user")
        .when(F.col("run_mode").isin(ANALYZE_MODE, INPUT_MODE), F.col("run_mode"))
        .otherwise("invalid_mode")
    )
    return user_id_by_name(users, normalized).withColumn("outcome", outcome)


def resolve_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the user, project and validation outcome of each run request."""
    inputs = Inputs(spark, data_dir)
    callers = resolve_callers(
        inputs.table("run_requests"), inputs.table("user_accounts")
    )
    formatted_timestamp = text.format_timestamp(F.col("requested_at")).alias("stamp")
    resolved = project_id_by_name(inputs.table("project_zones"), callers)
    return resolved.select(
        "request_id",
        "run_mode",
        "user_name",
        "user_id",
        "project_id",
        "outcome",
        formatted_timestamp,
    )


CLEANED_REQUESTS_SQL = r"""
SELECT request_id, requested_at, project_name,
       lower(regexp_replace(COLUMNS('run_mode|first_name|last_name'),
                            '^[\s\pZ\v\x1c-\x1f\x{85}]+|[\s\pZ\v\x1c-\x1f\x{85}]+$', '', 'g'))
FROM run_requests
"""

RESOLVED_REQUESTS_SQL = f"""
WITH named AS (
    SELECT *, '{USER_PREFIX}' || first_name || '.' || last_name AS user_name FROM ({CLEANED_REQUESTS_SQL})
), resolved AS (
    SELECT *, (SELECT min(id) FROM user_accounts u WHERE u.user_name = named.user_name) AS user_id,
              (SELECT min(id) FROM project_zones WHERE naam = project_name) AS project_id
    FROM named
)
SELECT request_id, run_mode, user_name, user_id, project_id,
       CASE WHEN user_id IS NULL THEN 'unknown_user'
            WHEN run_mode IN ('analyze', 'input') THEN run_mode
            ELSE 'invalid_mode' END AS outcome,
       strftime(requested_at, '%Y-%m-%d %H:%M:%S.%f') AS stamp
FROM resolved
"""
