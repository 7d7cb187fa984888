import pyarrow.parquet as pq
from pyspark.sql import functions as F

from plotsift.functions import geometry as geo
from plotsift.sources.store import TableStore


def plots(spark):
    x = 20 * F.floor(F.col("id") / 100) + F.hash("id") % 16 / 8
    y = 30 * (F.col("id") % 100) + F.xxhash64("id") % 16 / 8
    return spark.range(0, 10_000, 1, 1).select(
        "id", geo.box(x, y, x + 15, y + 25).alias("geometry")
    )


def size(directory):
    return sum(file.stat().st_size for file in directory.rglob("*.parquet"))


def test_store_compresses_geometries_better_than_default_codec(spark, tmp_path):
    stored_df = TableStore(spark, str(tmp_path / "store")).replace(
        "plots", plots(spark)
    )
    stored_df.write.parquet(str(tmp_path / "plain"))
    assert stored_df.collect() == plots(spark).collect()
    assert size(tmp_path / "store") < 0.8 * size(tmp_path / "plain")


def test_store_dictionary_encodes_labels_but_not_geometries(spark, tmp_path):
    input_df = plots(spark).select(
        F.lit("garden").alias("label"),
        "geometry",
        F.explode(F.lit([1, 2])).alias("project"),
    )
    stored_df = TableStore(spark, str(tmp_path)).replace("plots", input_df)
    assert stored_df.collect() == input_df.collect()
    [file] = tmp_path.rglob("*.parquet")
    columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    dictionary_columns = {
        column["path_in_schema"] for column in columns if column["has_dictionary_page"]
    }
    assert dictionary_columns == {"label", "project", "geometry.dimension"}
