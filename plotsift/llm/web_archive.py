"""Store web pages as WARC records, deduplicated by payload. Duplicates are written as revisit records."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plotsift.llm.spread import lookup_join
from plotsift.llm.warc_source import read_warc, write_warc
from plotsift.workspace import checkpoint, snapshot

# The standard WARC profile for a revisit whose payload matches that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def base32_sha1(payload: str | Column) -> Column:
    """Return a payload's SHA-1 in WARC digest format: 32 upper-case Base32 characters (RFC 4648)."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            F.lpad(F.conv(F.substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in (1, 11, 21, 31)
        )
        return F.translate(
            F.concat(*groups),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    # Transforming a one-element array binds the hash to a lambda variable, so it is computed only once.
    return F.transform(F.array(F.sha1(payload)), hex_to_base32)[0]


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression: str = "gzip",
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row, with the UTF-8 encoded ``html`` as its payload.

    Among identical payloads of at least ``min_revisit_bytes``, the smallest page id becomes the response and the
    others become revisits. Deduplication uses digests only, and the payloads of revisits are not read again.

    A null ``html`` is stored as an empty payload, and a null ``url`` as ``urn:page:<id>``. A row with a null id is
    always a response. Duplicate rows each get a record, and those sharing a response's id are all responses. Empty
    input gives an empty directory, and other columns are ignored. URLs and payloads are never truncated.
    """
    payloads = pages.selectExpr(
        "page_id", "url", "CAST(coalesce(html, '') AS binary) AS payload"
    )
    hashed = payloads.withColumns(
        {"digest": base32_sha1("payload"), "bytes": F.length("payload").cast("long")}
    )
    digests = checkpoint(
        hashed.drop("payload").filter(F.col("bytes") >= min_revisit_bytes)
    )
    id_ranges = digests.groupBy("digest").agg(
        F.min("page_id").alias("first"), F.max("page_id").alias("last")
    )
    duplicates = id_ranges.filter("first < last").drop("last")
    revisits = checkpoint(
        lookup_join(digests, duplicates, "digest", spread_by="page_id").filter(
            "first < page_id"
        )
    )

    responses = hashed.join(
        snapshot(revisits.select("page_id", "digest")).lookup,
        ["page_id", "digest"],
        "anti",
    )
    records = responses.unionByName(revisits, allowMissingColumns=True)
    is_revisit = F.col("first").isNotNull()
    date = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    columns = {
        "record_type": F.when(is_revisit, "revisit").otherwise("response"),
        "record_id": _record_id("page_id", date),
        "date": F.lit(f"{date:%Y-%m-%dT%H:%M:%SZ}"),
        "target_uri": F.expr("coalesce(url, concat_ws(':', 'urn:page', page_id))"),
        "payload_digest": F.concat(F.lit("sha1:"), "digest"),
        "refers_to": F.when(is_revisit, _record_id("first", date)),
        "profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "content_type": F.lit("application/http; msgtype=response"),
        "page_id": F.col("page_id"),
        "refers_to_page_id": F.col("first"),
        "payload_length": F.col("bytes"),
        "http_head": F.concat(F.lit(http_head), "bytes"),
        "payload": F.col("payload"),
    }
    write_warc(
        records.select(*(value.alias(name) for name, value in columns.items())),
        path,
        compression,
    )


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`archive_pages`, one row per record.

    The columns are ``page_id``, ``url``, ``record_type``, ``refers_to`` (a page id), ``payload``, ``payload_bytes``
    and ``payload_digest``. A response's size and digest are computed from its payload. A revisit has no payload,
    so they come from its headers.
    """
    base_schema = (
        "page_id long, target_uri string, record_type string, refers_to_page_id long"
    )
    responses = read_warc(
        spark, path, "record_type = 'response'", f"{base_schema}, payload binary"
    ).withColumns(
        {
            "payload_length": F.length("payload").cast("long"),
            "payload_digest": base32_sha1("payload"),
        }
    )
    revisit_schema = f"{base_schema}, payload_length long, payload_digest string"
    revisits = read_warc(spark, path, "record_type = 'revisit'", revisit_schema)
    revisits = revisits.withColumn(
        "payload_digest", F.substring_index("payload_digest", ":", -1)
    )
    renames = {
        "target_uri": "url",
        "refers_to_page_id": "refers_to",
        "payload_length": "payload_bytes",
    }
    return responses.unionByName(revisits, allowMissingColumns=True).withColumnsRenamed(
        renames
    )


def _record_id(id_col: str, date: datetime) -> Column:
    """Build a name-based UUID, so revisits can derive their response's id and retried tasks produce the same ids."""
    name = F.concat_ws(" ", id_col, "digest", F.lit(date.isoformat()))
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
