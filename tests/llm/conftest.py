import os
from pathlib import Path

import duckdb
import pytest


@pytest.fixture(scope="session")
def corpus():
    """Return the sample data directory at a scale factor with enough labels for training."""
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_SCALE", "sf0.01")
    )


@pytest.fixture(scope="session")
def in_duckdb():
    def run_query(query, data_dir, table):
        with duckdb.connect() as conn:
            path = Path(data_dir) / f"{table}.parquet"
            conn.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
            return conn.execute(query).fetchall()

    return run_query
