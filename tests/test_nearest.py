from pyspark.sql import functions as F

from plotsift.functions import geometry as geo
from plotsift.operators.nearest import find_distant_candidates
from tests.support.shapes import box
from tests.support.tables import layer


def test_distant_search_shuffles_only_candidate_targets(spark, settings, work):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    x = 8 * F.floor(F.col("id") / 160)
    y = 8 * (F.col("id") % 160)
    targets_df = spark.range(0, 25_600, 1, 2).select(
        F.col("id").alias("b"), geo.box(x, y, x + 4, y + 4).alias("geometry")
    )
    with work() as metrics:
        candidates = find_distant_candidates(
            layer(spark, "a", [box(-900, -900, -890, -890)]), targets_df, ["a"], 3
        ).collect()
    assert {0, 1, 160} <= {row.b for row in candidates}
    assert metrics.shuffled_rows < 2_560
