"""Tests for reading and writing WARC archives. All pages, URLs and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import re
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql.datasource import (
    EqualTo,
    GreaterThan,
    In,
    IsNull,
    Not,
    StringStartsWith,
)
from pyspark.sql.types import StructType

from plotsift.llm.files import qualify_path
from plotsift.llm.queries import ARCHIVED_PAGES_SQL, page_archive
from plotsift.llm.warc_records import format_record, gzip_member
from plotsift.llm.warc_source import (
    WarcCommitMessage,
    WarcReader,
    WarcSource,
    WarcWriter,
    read_warc,
    write_warc,
)
from plotsift.llm.web_archive import archive_pages, read_archived_pages
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    frame,
    get_physical_plan,
    assert_rows_equal,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
NESTED_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)
CHUNKED_RESPONSE = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n"
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: folded\r\n  line\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a.example/\r\nContent-Type: application/http\r\n"
    + b"Content-Length: %d\r\n\r\n%s\r\n\r\n"
    % (len(CHUNKED_RESPONSE), CHUNKED_RESPONSE),
]


def read_directly(path, schema, *filters):
    reader = WarcReader(str(path), StructType.fromDDL(schema))
    assert not reader.pushFilters(list(filters))
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


def test_full_table_matches_sql(spark, corpus, in_duckdb):
    assert_rows_equal(
        page_archive(spark, corpus), in_duckdb(ARCHIVED_PAGES_SQL, corpus, "pages")
    )


def test_writes_and_reads_archives_from_any_thread(spark, tmp_path):
    def run_in_new_thread(action):
        with ThreadPoolExecutor(1) as pool:
            return pool.submit(action).result()

    pages = frame(spark, PAGE_SCHEMA, [(1, "u", "same"), (2, "v", "same")])
    run_in_new_thread(lambda: archive_pages(pages, str(tmp_path)))
    actual = run_in_new_thread(lambda: read_archived_pages(spark, str(tmp_path)))
    assert_rows_equal(actual.select("page_id", "refers_to"), [(1, None), (2, 1)])


def test_edge_case_long_and_duplicate_pages_round_trip(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, NESTED_WARC_RECORD]
    pages = [(n, f"http://a.example/é{n}", text) for n, text in enumerate(texts)]
    extra_pages = [
        (50, None, NESTED_WARC_RECORD),
        (51, "http://b.example/\r\nX: y", NESTED_WARC_RECORD),
    ]
    extra_pages += [(52, "u", "x"), pages[-1], (None, "u", NESTED_WARC_RECORD)]
    df = with_conflicting_columns(
        frame(spark, PAGE_SCHEMA, pages + extra_pages), "payload", "digest", "first"
    )
    archive_pages(df.repartition(3), str(tmp_path), min_revisit_bytes=2)

    def get_length_and_digest(text):
        payload = (text or "").encode()
        return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()

    expected = [
        (n, url, "response", None, (t or "").encode(), *get_length_and_digest(t))
        for n, url, t in pages + extra_pages[2:]
    ]
    expected += [
        (
            50,
            "urn:page:50",
            "revisit",
            len(texts) - 1,
            None,
            *get_length_and_digest(NESTED_WARC_RECORD),
        )
    ]
    expected += [
        (
            51,
            "http://b.example/%0D%0AX: y",
            "revisit",
            len(texts) - 1,
            None,
            *get_length_and_digest(NESTED_WARC_RECORD),
        )
    ]
    assert_rows_equal(read_archived_pages(spark, str(tmp_path)), expected)

    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    [target_id] = set(
        re.findall(rb"WARC-Refers-To: (<urn:uuid:[-0-9a-f]{36}>)", decompressed)
    )
    assert b"WARC-Type: response\r\nWARC-Record-ID: " + target_id in decompressed


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive_pages(frame(spark, PAGE_SCHEMA, []), str(tmp_path / "new"))
    assert_rows_equal(read_archived_pages(spark, str(tmp_path / "new")), [])


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_single_archive_is_split_and_filters_are_pushed_down(
    spark, tmp_path, compression
):
    rows = [
        (
            ["request", "response"][n % 2],
            f"<{n}>",
            "2024-01-01T00:00:00Z",
            n,
            NESTED_WARC_RECORD.encode(),
        )
        for n in range(90)
    ]
    records = frame(
        spark,
        "record_type string, record_id string, date string, serial long, payload binary",
        rows,
    )
    write_warc(records.coalesce(1), str(tmp_path), compression, split_bytes=1000)
    (tmp_path / ".lost-attempt.warc").write_bytes(THIRD_PARTY_RECORDS[0])
    schema = records.schema.toDDL()
    assert len(WarcReader(str(tmp_path), records.schema, 3000).partitions()) > 3

    filtered = read_warc(
        spark, str(tmp_path), "record_type = 'response' AND serial > 80", schema, 3000
    )
    assert not re.search(
        r"Filter \(.*(record_type|serial)", get_physical_plan(filtered)
    )
    assert_rows_equal(filtered, rows[81::2])
    unfiltered = read_warc(spark, str(tmp_path), schema=schema, partition_bytes=3000)
    assert_rows_equal(
        unfiltered.filter("serial = 1").union(unfiltered), [rows[1], *rows]
    )


@pytest.mark.parametrize(
    "content",
    [
        b"".join(THIRD_PARTY_RECORDS),
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS)),
        gzip.compress(b"".join(THIRD_PARTY_RECORDS)),
    ],
    ids=["plain", "gzip per record", "gzip as a whole"],
)
def test_reads_third_party_archives(spark, tmp_path, content):
    (tmp_path / "crawl.warc").write_bytes(content)
    schema = "record_type string, x_note string, payload binary"
    assert read_directly(tmp_path, schema) == [
        ("warcinfo", "folded line", b"info"),
        ("response", None, b"abc"),
    ]
    assert read_directly(tmp_path, schema, EqualTo(("record_type",), "response")) == [
        ("response", None, b"abc")
    ]


def test_pushed_filters_treat_missing_headers_as_sql_null(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))

    def read_record_types(*filters):
        schema = "record_type string, target_uri string, content_length long"
        return [row[0] for row in read_directly(tmp_path, schema, *filters)]

    assert read_record_types(Not(StringStartsWith(("target_uri",), "ftp"))) == [
        "response"
    ]
    assert read_record_types(IsNull(("target_uri",))) == ["warcinfo"]
    assert read_record_types(Not(In(("record_type",), ("request", None)))) == []
    assert read_record_types(
        GreaterThan(("content_length",), 10),
        In(("record_type",), ("response", "warcinfo")),
    ) == ["response"]


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    valid_member = gzip_member(format_record([("WARC-Type", "response")], b"sound"), 1)
    large_member = gzip_member(
        format_record([("WARC-Type", "resource")], LONG_TEXT[:100_000].encode()), 1
    )
    (tmp_path / "crawl.warc.gz").write_bytes(
        large_member[:-5000] + b"\xff" * 5000 + valid_member
    )
    schema = "record_type string, payload binary"
    assert read_directly(tmp_path, schema, EqualTo(("record_type",), "response")) == [
        ("response", b"sound")
    ]
    assert read_directly(tmp_path, "record_type string") == [
        ("resource",),
        ("response",),
    ]
    with pytest.raises(ValueError, match="crawl.warc.gz is malformed"):
        read_directly(tmp_path, schema)


@pytest.mark.parametrize(
    "content",
    [
        b"<html>",
        THIRD_PARTY_RECORDS[0][:-6],
        THIRD_PARTY_RECORDS[0].replace(b": 4", b": four"),
    ],
    ids=range(3),
)
def test_rejects_malformed_archive(spark, tmp_path, content):
    (tmp_path / "crawl.warc").write_bytes(content)
    with pytest.raises(ValueError, match="malformed"):
        read_directly(tmp_path, "payload binary")


def test_multi_megabyte_header_is_not_truncated(spark, tmp_path):
    url = "http://a.example/" + "x" * 17_000_000
    archive_pages(frame(spark, PAGE_SCHEMA, [(1, url, "page")]), str(tmp_path))
    assert_rows_equal(
        read_archived_pages(spark, str(tmp_path)).selectExpr("length(url)", "payload"),
        [(len(url), b"page")],
    )


def test_archive_loaded_with_spark_read_supports_independent_filters(spark, tmp_path):
    archive_dir = str(tmp_path / "a folder")
    archive_pages(
        frame(spark, PAGE_SCHEMA, [(n, "u", str(n % 4)) for n in range(10)]),
        archive_dir,
    )
    records = spark.read.format("warc").load(archive_dir)
    responses, revisits = (
        records.filter(f"record_type = '{record_type}'")
        for record_type in ("response", "revisit")
    )
    assert (responses.count(), records.count()) == (4, 10)
    assert_rows_equal(
        responses.union(revisits).groupBy("record_type").count(),
        [("response", 4), ("revisit", 6)],
    )


def test_path_without_scheme_resolves_to_default_file_system(spark, settings, tmp_path):
    viewfs_conf = {
        "fs.defaultFS": "viewfs://cluster/",
        "fs.viewfs.mounttable.cluster.link./user": tmp_path.as_uri(),
    }
    settings(viewfs_conf)
    assert qualify_path(spark, "/user/x y") == "viewfs://cluster/user/x%20y"
    source = WarcSource({"path": "/user/x y"})
    source.working_folder = qualify_path(spark, ".")
    assert source.reader(StructType()).path == "viewfs://cluster/user/x%20y"


def test_partial_commit_is_not_visible_to_readers(spark, tmp_path):
    writer = WarcWriter(str(tmp_path), compressed=True, split_bytes=1000)
    records = pa.record_batch(
        {
            "record_type": ["resource"],
            "record_id": ["<1>"],
            "date": ["2024-01-01T00:00:00Z"],
        }
    )
    with pytest.raises(OSError):
        writer.commit(
            [writer.write(iter([records])), WarcCommitMessage("lost.warc.gz")]
        )
    assert (
        len(list(tmp_path.glob("*.warc.gz"))) == 1
        and read_directly(tmp_path, "record_id string") == []
    )
    writer.commit([writer.write(iter([records]))])
    assert read_directly(tmp_path, "record_id string") == [("<1>",)]
