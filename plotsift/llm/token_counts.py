"""Count tokens map-side: nothing is shuffled, and the Python worker returns only the counts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotsift.llm.text import BATCH_BYTES, apply_text_udf
from plotsift.llm.tokenizer import broadcast_encoder


def count_tokens(
    docs: DataFrame,
    vocab_path: str,
    text_col: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each row's full text, excluding BOS and EOS tokens.

    ``vocab_path`` is a ``.json`` or ``.model`` file that only needs to exist on the driver. An Arrow UDF
    processes batches of about ``batch_bytes``, and :mod:`plotsift.llm.tokenizer` splits long texts at safe
    boundaries.

    Null and empty texts count as zero. Duplicate rows are counted separately, and empty input gives empty output.
    Existing ``n_bytes`` and ``n_tokens`` columns are overwritten; all other columns are preserved.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, vocab_path)

    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(get_encoder().lengths(texts))

    n_bytes = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    return docs.withColumns(
        {
            "n_bytes": n_bytes,
            "n_tokens": apply_text_udf(token_count, text_col, "long", batch_bytes),
        }
    )
