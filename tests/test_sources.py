import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from plotsift.operators import bloom
from plotsift.plans.loading import load_from_database
from plotsift.sources import pruning
from plotsift.sources.inputs import Inputs, scan_layer
from plotsift.sources.schemas import SchemaError
from plotsift.sources.sinks import insert_if_absent
from plotsift.sources.store import ConcurrentWriteError, Table, TableStore, TableWrite
from plotsift.workspace import new_checkpoint_path, get_checkpoint_dir, snapshot
from tests.support.shapes import box
from tests.support.tables import assert_rows_match, frame


def create_key_value_df(spark, *rows):
    return frame(spark, "key bigint, value string", rows)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path)


@pytest.fixture
def database(spark, tmp_path):
    """Return the JDBC URL of an empty in-memory Derby database."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"


@pytest.mark.parametrize(
    "columns", ["id bigint, geometry binary", "id string, naam string, geometry binary"]
)
def test_read_fails_on_missing_or_mistyped_column(spark, tmp_path, columns):
    frame(spark, columns, []).write.parquet(str(tmp_path / "project_zones.parquet"))
    with pytest.raises(SchemaError, match="project_zones"):
        Inputs(spark, tmp_path).zones()


def test_scan_layer_reads_temp_view(spark):
    frame(
        spark, "outline binary", [(box(0, 0, 2, 3),), (None,)]
    ).createOrReplaceTempView("outlines")
    assert_rows_match(
        scan_layer(spark, "outlines", "outline").select("status", "geometry.area"),
        [("valid", 6.0), ("null", None)],
    )


def test_append_upsert_and_compaction(spark, store):
    store.commit(
        "one",
        TableWrite(
            "t",
            create_key_value_df(
                spark, (1, "a"), (1, "b"), (2, "c"), (None, "d"), (3, "e")
            ),
        ),
    )
    initial_df = store.read("t")
    store.ensure_tables({"t": Table({"key": "bigint", "value": "string"})})
    store.commit(
        "two",
        TableWrite(
            "t", create_key_value_df(spark, (1, "x"), (None, "y")), replaces=["key"]
        ),
    )
    store.commit(
        "three",
        TableWrite(
            "t",
            create_key_value_df(spark, (4, "z")),
            replaces=create_key_value_df(spark, (2, None)).select("key"),
        ),
    )
    assert not store.commit(
        "two", TableWrite("t", create_key_value_df(spark, (9, "never")))
    )
    expected = [(1, "x"), (None, "y"), (3, "e"), (4, "z")]
    assert_rows_match(TableStore(spark, store.root).read("t"), expected)

    store.compact("t")
    assert_rows_match(TableStore(spark, store.root).read("t"), expected)
    assert len(store.folders("t")) == 1 and initial_df.count() == 5


def test_second_concurrent_writer_fails(spark, store):
    concurrent_store = TableStore(spark, store.root)
    store.commit(None, TableWrite("t", create_key_value_df(spark, (1, "first"))))
    with pytest.raises(ConcurrentWriteError):
        concurrent_store.commit(
            None, TableWrite("t", create_key_value_df(spark, (1, "second")))
        )
    assert_rows_match(TableStore(spark, store.root).read("t"), [(1, "first")])


def test_commit_rejects_schema_mismatch(spark, store):
    store.ensure_tables({"t": Table({"key": "string"})})
    with pytest.raises(SchemaError):
        store.commit(None, TableWrite("t", create_key_value_df(spark, (1, "a"))))


@pytest.mark.parametrize(
    ("nulls_distinct", "null_rows"), [(True, ["c", "d", "e"]), (False, ["c"])]
)
def test_insert_if_absent_skips_existing_and_duplicate_keys(
    spark, store, nulls_distinct, null_rows
):
    for rows in (
        [(1, "b"), (1, "a"), (None, "c"), (None, "d")],
        [(1, None), (2, "f"), (None, "e")],
    ):
        insert_if_absent(
            store, None, "t", create_key_value_df(spark, *rows), ["key"], nulls_distinct
        )
    assert_rows_match(
        store.read("t"), [(1, "a"), (2, "f"), *((None, value) for value in null_rows)]
    )


def test_layer_round_trips_through_jdbc(spark, data, world, store, database):
    Inputs(spark, data).table("zoning").write.jdbc(database, "plan_areas")
    expected = [
        (
            "zoning",
            z.zoning_id,
            z.voorschriften,
            None if z.raw is None else len(z.raw),
            z.shape.area if z.status == "valid" else None,
        )
        for z in world.rows("zoning")
    ]
    assert_rows_match(
        load_from_database(store, database, {"zoning": "plan_areas"}, readers=3),
        expected,
    )


def test_checkpoint_path_uses_configured_directory(spark):
    assert new_checkpoint_path(spark, "anything").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_session_requires_shared_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_partial_compaction_keeps_older_files_without_restoring_deleted_rows(
    spark, store
):
    store.commit(
        None,
        TableWrite("t", create_key_value_df(spark, (1, "old"), (2, "old"), (3, "old"))),
    )
    store.commit(
        None,
        TableWrite(
            "t",
            create_key_value_df(spark, (1, "newer"), (4, "newer")),
            replaces=["key"],
        ),
    )
    store.commit(
        None,
        TableWrite(
            "t",
            create_key_value_df(spark, (4, "newest")),
            replaces=create_key_value_df(spark, (2, ""), (4, "")).select("key"),
        ),
    )
    oldest_dir = store.folders("t")[0]
    store.compact("t", last=2)
    reopened_store = TableStore(spark, store.root)
    assert (
        len(reopened_store.folders("t")) == 2
        and reopened_store.folders("t")[0] == oldest_dir
    )
    assert_rows_match(
        reopened_store.read("t"), [(1, "newer"), (3, "old"), (4, "newest")]
    )


@pytest.mark.parametrize(
    "kind, key", [("bigint", "id * 1000"), ("string", "format_string('é%08d', id)")]
)
def test_sparse_key_lookup_prunes_scan_of_sorted_table(
    spark, store, work, monkeypatch, kind, key
):
    monkeypatch.setattr(pruning, "MIN_PRUNED_BYTES", 0)
    store.ensure_tables({"t": Table({"key": kind, "value": "string"}, sorted_by="key")})
    df = spark.range(0, 2_000_000, 1, 2).selectExpr(
        "id", f"if(id > 0, {key}, NULL) AS key", "'old' AS value"
    )
    store.commit(None, TableWrite("t", df))
    store.commit(
        None,
        TableWrite(
            "t",
            df.filter("id % 20000 = 0").withColumn("value", F.lit("new")),
            replaces=["key"],
        ),
    )
    lookup_df = df.filter("id % 10000 < 3").select("key").checkpoint()
    with work() as metrics:
        matched_df = store.read("t", like=lookup_df).join(
            lookup_df.toDF("wanted"), F.expr("key <=> wanted")
        )
        assert_rows_match(
            matched_df.groupBy("value").count(), [("old", 500), ("new", 100)]
        )
    assert metrics.read_rows < 2_000_000 / 10


def test_small_batch_insert_shuffles_few_target_table_rows(spark, store, work):
    store.commit(
        None,
        TableWrite(
            "t", spark.range(300_000).selectExpr("id AS key", "'stored' AS value")
        ),
    )
    batch_df = spark.range(299_500, 300_500).selectExpr(
        "id AS key", "'offered' AS value"
    )
    with work() as metrics:
        insert_if_absent(store, None, "t", batch_df, ["key"])
    assert_rows_match(
        store.read("t").groupBy("value").count(),
        [("stored", 300_000), ("offered", 500)],
    )
    assert metrics.shuffled_rows < 10 * 1000


def test_bloom_filter_has_no_false_negatives_and_is_skipped_above_size_limit(
    spark, monkeypatch
):
    df = spark.range(50_000).selectExpr(
        "nullif(id % 9000, 0) AS a", "nullif(string(id % 7), '0') AS b", "id"
    )
    lookup_df = snapshot(df.filter("id % 100 = 0"))
    filtered_df = bloom.apply_bloom_filter(df, lookup_df, ["a", "b"])
    assert (
        filtered_df.filter("id % 100 = 0").count() == 500
        and filtered_df.count() < 500 + 50_000 / 100
    )
    monkeypatch.setattr(bloom, "MAX_WORDS", 10)
    assert bloom.apply_bloom_filter(df, lookup_df, ["a", "b"]) is df
