"""Enforces unique and foreign key constraints when appending to stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotsift.operators.bloom import apply_bloom_filter
from plotsift.operators.rows import filter_new_keys, find_orphan_rows, first_per_key
from plotsift.sources.store import Table, TableStore, TableWrite
from plotsift.workspace import snapshot


class ForeignKeyError(ValueError):
    """Raised when rows reference a key that is missing from the parent table."""


def require_foreign_key(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> None:
    orphans_df = find_orphan_rows(
        child_df.select(foreign_key).distinct(), foreign_key, parent_df, parent_key
    )
    orphan_count, example = orphans_df.agg(F.count("*"), F.min(foreign_key)).first()
    if orphan_count:
        raise ForeignKeyError(
            f"{orphan_count} value(s) of {foreign_key} refer to nothing, such as {example!r}"
        )


def insert_if_absent(
    store: TableStore,
    batch_id: str | None,
    table: str,
    df: DataFrame,
    keys: Sequence[str],
    nulls_distinct: bool = True,
    also: Sequence[TableWrite] = (),
) -> bool:
    """Append one row per new key, leaving existing rows unchanged. Return False if the batch is already committed.

    Incoming rows are deduplicated by key, keeping the first when ordered by the remaining columns. With
    ``nulls_distinct``, keys containing a null never conflict, as in a unique index, so such rows are always inserted.
    A Bloom filter of the incoming keys prefilters the table scan, so the shuffle scales with the batch size.
    ``also`` lists additional writes to commit in the same batch.
    """
    if store.has_batch(batch_id):
        return False
    store.ensure_tables({table: Table(dict(df.dtypes))})
    value_cols = [name for name in df.columns if name not in keys]
    batch = snapshot(df)
    existing_df = store.read(table).select(*keys)
    df, candidates_df = batch.rows, (
        apply_bloom_filter(existing_df, batch, keys)
        if store.folders(table)
        else existing_df
    )
    if nulls_distinct:
        has_null_key = " OR ".join(f"`{key}` IS NULL" for key in keys)
        deduped_df = first_per_key(
            df.filter(f"NOT ({has_null_key})"), keys, value_cols
        ).unionByName(df.filter(has_null_key))
    else:
        deduped_df = first_per_key(df, keys, value_cols)
    return store.commit(
        batch_id,
        TableWrite(
            table, filter_new_keys(deduped_df, candidates_df, keys, nulls_distinct)
        ),
        *also,
    )
