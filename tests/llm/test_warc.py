"""Tests for WARC round trips, payload deduplication and format compliance."""

import base64
import gzip
import hashlib
import random
import zlib
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tallyhouse.llm import queries, queries_sql, revisits, warc
from tallyhouse.sources.folders import Folder
from tests.builders import configured
from tests.comparison import assert_matches_sql, collect_sorted_rows, shuffled_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, pages

DATE = "2024-05-01T00:00:00Z"

# Synthetic payloads that mimic WARC record boundaries.
LINE_BREAKS = [
    "".join(random.Random(n).choices(["\r", "\n", "\r\n", "x"], k=n % 9))
    for n in range(150)
]
FALSE_BOUNDARY_PAYLOADS = [
    "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    *("\r\n" * n for n in range(6)),
]
PAYLOADS = [*EDGE_CASE_TEXTS, *FALSE_BOUNDARY_PAYLOADS, *LINE_BREAKS]
ROWS = [
    *(
        (page_id, f"http://a.test/{page_id}", html)
        for page_id, html in enumerate(PAYLOADS)
    ),
    *[(999, "http://a.test/again", "repeated row")] * 3,
    (None, None, "one"),
    (None, "http://a.test/\r\nWARC-Type: injected", "no id"),
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def members(archive_dir):
    """Yield the decompressed content of each non-empty gzip member in every archive."""
    for path in archive_dir.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            if content := decompressor.decompress(remaining):
                yield content
            assert decompressor.eof
            remaining = decompressor.unused_data


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("crawl") / "archives"
    responses_df = warc.build_response_records(pages(spark, ROWS), DATE)
    warc.write_archives(revisits.deduplicate(responses_df), str(archive_dir))
    return archive_dir


def test_every_record_is_a_well_formed_gzip_member(archives):
    headers_by_id = {}
    for member in members(archives):
        raw_headers, _, body = member.partition(b"\r\n\r\n")
        version, *lines = raw_headers.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        assert (version, body[int(headers["Content-Length"]) :]) == (
            "WARC/1.1",
            b"\r\n\r\n",
        )
        assert headers["WARC-Block-Digest"] == f"sha1:{digest(body[:-4])}"
        headers_by_id[headers["WARC-Record-ID"]] = headers
    assert len(headers_by_id) == len(ROWS)
    for headers in headers_by_id.values():
        original = headers_by_id[
            headers.get("WARC-Refers-To", headers["WARC-Record-ID"])
        ]
        assert original["WARC-Type"] == "response"
        assert original["WARC-Payload-Digest"] == headers["WARC-Payload-Digest"]


def test_deduplication_keeps_payload_on_largest_page_id(spark, archives):
    resolved_df = revisits.resolve_revisits(warc.read_archives(spark, str(archives)))
    expected, original_ids = [], {}
    for page_id, _, html in sorted(
        ROWS, key=lambda row: -(row[0] or 0) + (row[0] is None)
    ):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", original_ids[payload])
            if payload in original_ids
            else ("response", None)
        )
        original_ids.setdefault(payload, page_id)
        expected.append((page_id, len(payload), digest(payload), *type_and_ref))
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original.page_id",
    ]
    assert Counter(collect_sorted_rows(resolved_df, *columns)) == Counter(expected)


def test_payloads_are_restored_exactly_after_merging_later_crawl(
    spark, archives, tmp_path
):
    new_rows = [(5_000, "http://b.test/", "one"), (5_001, "http://b.test/new", "new")]
    merged_df = warc.read_archives(spark, str(archives)).union(
        warc.build_response_records(pages(spark, new_rows), DATE)
    )
    warc.write_archives(revisits.deduplicate(merged_df), str(tmp_path / "merged"))
    restored_df = revisits.restore_payloads(
        warc.read_archives(spark, str(tmp_path / "merged"))
    )
    actual = collect_sorted_rows(restored_df, "page_id", "payload", "refers_to_uri")
    expected = [
        (page_id, (html or "").encode()) for page_id, _, html in ROWS + new_rows
    ]
    assert Counter(row[:2] for row in actual) == Counter(expected)
    assert [uri for _, payload, uri in actual if payload == b"one"] == [
        new_rows[0][1]
    ] * 2 + [None]


def test_small_payloads_skip_deduplication_and_orphan_revisit_has_null_size(spark):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    records_df = revisits.deduplicate(
        warc.build_response_records(pages(spark, rows), DATE), min_payload_bytes=3
    )
    resolved_df = revisits.resolve_revisits(records_df.filter("page_id != 4"))
    assert collect_sorted_rows(
        resolved_df, "page_id", "record_type", "payload_bytes"
    ) == [
        (1, "response", 2),
        (2, "response", 2),
        (3, "revisit", None),
    ]


def test_record_over_16_megabytes_stays_valid(spark, tmp_path):
    small_df = pages(spark, [(1, "u", "é")]).repartition(1)
    large_df = small_df.withColumn("html", F.repeat("html", 9_000_000))
    warc.write_archives(
        warc.build_response_records(large_df, DATE), str(tmp_path / "huge")
    )
    assert [member.count("é".encode()) for member in members(tmp_path / "huge")] == [
        9_000_000
    ]


# Synthetic archive that mimics the output of a third-party tool.
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    b"WARC/1.0\r\nwarc-type:response\r\ncontent-length: 21\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\n\xff\x00\r\n\r\n"
)


def test_reads_third_party_archives_and_rejects_truncated_files(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_WARC))
    actual = collect_sorted_rows(
        warc.read_archives(spark, str(tmp_path)), "record_type", "page_id", "payload"
    )
    assert actual == [("response", None, b"\xff\x00")]
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_WARC[:-12]))
    with pytest.raises(PythonException, match="b.warc.gz"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_read_fails_after_partial_write(spark, tmp_path, monkeypatch):
    original_move_to = Folder.move_to
    archive_dir = tmp_path / "stopped"

    def fail_after_first_archive(source, target):
        if any(archive_dir.glob("*.warc.gz")):
            raise InterruptedError
        original_move_to(source, target)

    monkeypatch.setattr(Folder, "move_to", fail_after_first_archive)
    with pytest.raises(InterruptedError):
        warc.write_archives(
            warc.build_response_records(pages(spark, ROWS).repartition(3), DATE),
            str(archive_dir),
        )
    with pytest.raises(Exception, match="unfinished-"):
        warc.read_archives(spark, str(archive_dir)).collect()


def test_deduplication_shuffles_only_revisit_records(spark):
    rows = [
        (n, f"http://a.test/{n}", f"<p>{n % 10 if n < 1_500 else n}")
        for n in range(5_000)
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        records_df = revisits.deduplicate(
            warc.build_response_records(pages(spark, rows), DATE)
        )
        assert shuffled_rows(records_df) < 2_000
    assert records_df.filter(F.col("record_type") == warc.REVISIT).count() == 1_490


def test_empty_input_produces_empty_archives(spark, tmp_path):
    records_df = revisits.deduplicate(
        warc.build_response_records(pages(spark, []), DATE)
    )
    warc.write_archives(records_df, str(tmp_path / "none"))
    assert (
        revisits.resolve_revisits(
            warc.read_archives(spark, str(tmp_path / "none"))
        ).count()
        == 0
    )


def test_archived_sample_pages_match_reference_sql(spark, sample_inputs):
    actual_df = queries.archived_pages(spark, sample_inputs).drop("payload_digest")
    assert_matches_sql(actual_df, queries_sql.ARCHIVE_RECORDS, sample_inputs)
