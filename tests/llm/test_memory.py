import subprocess
import sys

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from plotsift.llm.text import BATCH_BYTES, apply_text_udf

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

RELEASE_MEMORY_SCRIPT = """
import resource
from plotsift.llm.memory import release_freed_memory

def resident():
    return int(open("/proc/self/statm").read().split()[1]) * resource.getpagesize()

blocks = [bytearray(b"x") * (64 << 10) for _ in range(1040)]
blocks = blocks[64::65]
before = resident()
release_freed_memory()
print(before - resident())
"""


def test_udf_receives_long_texts_untruncated_in_bounded_batches(spark):
    @F.arrow_udf("long")
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    texts_df = spark.range(0, 200, 1, 1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    sizes = texts_df.select(
        apply_text_udf(lambda batch: pc.binary_length(batch), "text", "int")
    ).collect()
    assert sizes == [(100_000,)] * 200
    assert texts_df.select(F.max(get_batch_bytes("text"))).first()[0] < BATCH_BYTES


def test_preserves_configured_arrow_batch_size(spark, settings):
    settings({ARROW_BATCH_BYTES_KEY: "33554432"})
    configured_size = spark.conf.get(ARROW_BATCH_BYTES_KEY)
    apply_text_udf(lambda batch: batch, "text", "string")
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == configured_size


def test_releases_fragmented_free_memory_to_os(pytestconfig):
    released_bytes = subprocess.check_output(
        [sys.executable, "-c", RELEASE_MEMORY_SCRIPT], cwd=pytestconfig.rootpath
    )
    assert int(released_bytes) > 48 << 20
