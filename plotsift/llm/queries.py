"""Entry points that run each operator with production settings on a full ``<name>.parquet`` table in a directory.

The three classifiers exclude a fixed subset of the documents from training and flag it as ``held_out``, so that
their accuracy can be measured directly on the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plotsift.llm import quality, toxicity
from plotsift.llm.divergence import profile_sources
from plotsift.llm.embedding_dedup import find_near_duplicate_vectors
from plotsift.llm.language import fit_language_model, identify_languages
from plotsift.llm.mixing import mix_sources, proportional_weights, tempered_weights
from plotsift.llm.packing import (
    WINDOW_DOCUMENTS,
    tokenize_into_pieces,
    pack,
    pack_in_order,
)
from plotsift.llm.simhash import find_near_duplicate_texts
from plotsift.llm.token_counts import count_tokens
from plotsift.llm.token_files import read_token_files, write_token_files
from plotsift.llm.tokenizer import get_tokenizer_path
from plotsift.llm.top_k import top_k
from plotsift.llm.vectors import quantize
from plotsift.llm.web_archive import archive_pages, read_archived_pages
from plotsift.workspace import checkpoint, new_checkpoint_path

PACKING_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
COUNTING_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
STREAM_VOCABULARY = "byte_bpe_50k.json"
STREAM_SEPARATOR_ID = 0

EMBEDDING_GROUPS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS (
    SELECT a.vec_id AS a, b.vec_id AS b FROM usable a JOIN usable b
    ON a.vec_id != b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.95
), reach(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT links.b, reach.other FROM reach JOIN links ON links.a = reach.vec_id AND reach.other < links.b
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, min(other) AS component_id,
    vec_id = min(other) AS kept
FROM reach GROUP BY vec_id
"""

ARCHIVED_PAGES_SQL = """
WITH hashed AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes,
    array_to_string(list_transform(range(32),
        lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, 1 + 5 * i, 5))::INT]), '')
        AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to
FROM hashed
"""

BEST_MATCHES_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id % 20 = 0 AND q.vec_id != c.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""

SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, (1 + 1000000000::HUGEINT * (count(*) + 1) // sum(count(*) + 1) OVER (PARTITION BY lang)) AS q
    FROM words GROUP BY lang, term HAVING count(DISTINCT doc) >= 3
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), shares AS (
    SELECT lang, source, term, q, coalesce(uses, 0) AS n,
        1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS uses FROM words GROUP BY ALL) USING (lang, source, term)
), pairs AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN pairs USING (lang, source, item) WHERE source != item
    UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 200
"""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def held_out(num_folds: int, fold: int) -> Column:
    """Return whether each document belongs to the given fold, based on a hash of its id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == fold).alias(
        "held_out"
    )


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quality and toxicity labels, excluding the held-out fold."""
    return table(spark, data_dir, "labels").filter(~held_out(4, 2))


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its tokens."""
    pieces = tokenize_into_pieces(
        docs,
        get_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_mix(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    window_size: int = WINDOW_DOCUMENTS,
) -> DataFrame:
    """Like :func:`packed_pieces`, but interleave the sources evenly in sequence id order. No text is shuffled."""
    metadata = F.struct(
        "doc_id", "source", F.monotonically_increasing_id().alias("number")
    ).alias("document")
    tokenizer_path = get_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir)
    tokenized = tokenize_into_pieces(
        docs.select(metadata, "text"),
        tokenizer_path,
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
        "document",
    )
    pieces = checkpoint(
        tokenized.select(
            "document.*", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
        )
    )
    first_pieces = pieces.filter("piece = 0").select("doc_id", "source", "number")
    positions = mix_sources(first_pieces, proportional_weights(first_pieces)).select(
        "number", "position"
    )
    positioned_pieces = pieces.join(positions.hint("merge"), "number").drop(
        "number", "source"
    )
    return pack_in_order(positioned_pieces, SEQUENCE_TOKENS, window_size).drop(
        "position"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.95 and mark the first of each group as kept."""
    return find_near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences, heuristically minimizing the number of sequences."""
    return packed_pieces(table(spark, data_dir, "documents"), tokenizer_dir)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be well-formed prose."""
    scored = quality.score_quality(
        table(spark, data_dir, "documents"), load_training_labels(spark, data_dir)
    )
    predicted = (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(4, 2), "score", predicted)


def page_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to web archives with deduplicated payloads, then read the records back."""
    archive_dir = output_dir or new_checkpoint_path(spark, "web-archive")
    archive_pages(table(spark, data_dir, "pages"), archive_dir)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return read_archived_pages(spark, archive_dir).select(*columns)


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every 20th embedding, after quantizing to steps of 1/64."""
    vectors = table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("embedding")
    )
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether the prediction is confident enough to accept."""
    docs = table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~held_out(5, 0)))
    )
    return predictions.select(
        "doc_id", held_out(5, 0), "lang_pred", "score", "accepted"
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose SimHash fingerprints of four-word shingles differ in at most four bits."""
    groups = find_near_duplicate_texts(table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def mixing_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in a mix that weights sources by the square root of their size."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, tempered_weights(docs))


def document_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and flag documents that exceed the 4,096-token context length."""
    token_counts = count_tokens(
        table(spark, data_dir, "documents"),
        get_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir),
    )
    return token_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be toxic and locate its toxic sentences."""
    docs = table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, load_training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(4, 2), "score", predicted, "sentences")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each language and source, rank the other sources by divergence and list its top 200 overrepresented terms."""
    profiles = profile_sources(table(spark, data_dir, "documents"))
    pairs = profiles.pair_divergences().selectExpr(
        "lang",
        "source",
        "'pair' AS part",
        "other AS item",
        "divergence AS value",
        "rank",
    )
    return pairs.union(
        profiles.distinctive_terms(200).selectExpr(
            "lang", "source", "'term'", "term", "excess", "rank"
        )
    )


def token_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as flat files of token ids, then read back each document's offset, length and checksum."""
    token_dir = output_dir or new_checkpoint_path(spark, "tokens")
    tokenizer_path = get_tokenizer_path(STREAM_VOCABULARY, tokenizer_dir)
    write_token_files(
        table(spark, data_dir, "documents"),
        token_dir,
        tokenizer_path,
        STREAM_SEPARATOR_ID,
    )
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
