"""Read and write web archives (WARC 1.1) using Spark's built-in file sources.

A DataFrame of records has the columns in ``FIELDS``, plus the response's ``http_head`` and
``payload`` as bytes. Headers are serialized and parsed with built-in expressions. Python is used
only to compress records and find record boundaries.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.llm.expressions import let, encode_utf8
from tallyhouse.llm.tasks import split_by_size
from tallyhouse.sources.folders import Folder, OwnedFolder

RESPONSE, REVISIT = "response", "revisit"

# Maps each column to its WARC header. The last is an extension, which other readers ignore.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to_id": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "page_id": "Tallyhouse-Page-ID",
}

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_MAX_BYTES_PER_ROW = 1 << 20
_IN_PROGRESS_PREFIX = "unfinished-"

# The base32 alphabets used by Spark and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(data: ColumnOrName) -> Column:
    """Return the SHA-1 digest of ``data`` in uppercase base32, as used in WARC headers."""

    def hex_to_base32(hex_digest: Column) -> Column:
        parts = (
            F.conv(F.substring(hex_digest, pos, 10), 16, 32) for pos in range(1, 41, 10)
        )
        return F.concat(*(F.lpad(part, 8, "0") for part in parts))

    digits = let(F.sha1(data), hex_to_base32)
    return F.translate(digits, _SPARK_DIGITS, _BASE32_DIGITS)


def record_id(*key_columns: ColumnOrName) -> Column:
    """Build a name-based UUID from ``key_columns``, so a retried task writes the same bytes."""
    digest = F.md5(
        F.to_json(F.array(*(F.struct(key).cast("string") for key in key_columns)))
    )
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def build_response_records(pages: DataFrame, date: str) -> DataFrame:
    """A response record of each page, captured at ``date``, such as ``2024-05-01T00:00:00Z``.

    The payload is the HTML in UTF-8, and empty for null. A null or empty url becomes
    ``about:blank``. Further columns are ignored.
    """
    payload = encode_utf8("html")
    http_head = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        F.length(payload),
    )
    records = pages.select(
        F.lit(RESPONSE).alias("record_type"),
        F.lit(date).alias("date"),
        F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank")).alias(
            "target_uri"
        ),
        sha1_base32(payload).alias("payload_digest"),
        *(
            F.lit(None).cast("string").alias(name)
            for name in FIELDS
            if name.startswith("refers")
        ),
        F.col("page_id").cast("long"),
        http_head.cast("binary").alias("http_head"),
        payload.alias("payload"),
    )
    record_uuid = record_id("page_id", "target_uri", "date", "payload_digest")
    return records.withColumn("record_id", record_uuid).select(
        *FIELDS, "http_head", "payload"
    )


def _serialize_record() -> Column:
    """Serialize a record, percent-encoding CR and LF in header values to prevent injection."""
    block = F.concat("http_head", "payload")
    headers = {
        header: F.col(name).cast("string") for name, header in FIELDS.items()
    } | {
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "WARC-Block-Digest": F.concat(F.lit("sha1:"), sha1_base32(block)),
        "WARC-Profile": F.when(
            F.col("record_type") == REVISIT, _IDENTICAL_PAYLOAD_PROFILE
        ),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.length("http_head") + F.length("payload")).cast("string"),
    }

    def format_header(header: str, value: Column) -> Column:
        for character in "\r\n":
            value = F.replace(value, F.lit(character), F.lit(f"%{ord(character):02X}"))
        return F.concat(F.lit(f"{header}: "), value)

    warc_head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), *(format_header(*item) for item in headers.items())
    )
    return F.concat(
        warc_head.cast("binary"), F.lit(_BLANK_LINE), block, F.lit(_BLANK_LINE)
    )


def write_archives(
    records: DataFrame,
    path: str,
    compression_level: int = 3,
    megabytes_per_file: int = 4096,
) -> None:
    """Write the records to a new folder of ``.warc.gz`` files, one gzip member per record.

    Each file holds about ``megabytes_per_file`` before compression, or less if its task has less
    data. Spark's text writer is used, so any storage backend works and a failed task leaves no
    files. An invalid archive stays in the folder as a marker until all files are renamed, so
    reading an interrupted write fails. An empty table produces a folder without records, and
    records may be of any size.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_size(batches, "record", _MAX_BYTES_PER_ROW):
            serialized = batch["record"].to_pylist()
            members = b"".join(
                gzip.compress(record, compression_level, mtime=0)
                for record in serialized
            )
            # The writer ends each row with a zero byte, which restores the one stripped below.
            # Gzip members under 16 MB already end in zero; otherwise append an empty member.
            if members[-1]:
                members += gzip.compress(b"", mtime=0)
            yield pa.record_batch({"members": [members[:-1]]})

    compressed_df = records.select(_serialize_record().alias("record")).mapInArrow(
        compress, "members binary"
    )
    folder = Folder(records.sparkSession, path)
    if folder.exists():
        raise FileExistsError(path)
    marker_folder = OwnedFolder.within(folder, _IN_PROGRESS_PREFIX)
    marker_folder.write_text(
        "not-an-archive.warc.gz", "The archives of this folder are incomplete.\n"
    )
    writer = compressed_df.select(F.col("members").cast("string")).write.mode("append")
    writer.option("maxRecordsPerFile", megabytes_per_file).text(
        path, "none", lineSep="\0"
    )
    for name in folder.names():
        if not name.startswith(_IN_PROGRESS_PREFIX):
            (folder / name).move_to(folder / f"{name.removesuffix('.txt')}.warc.gz")
    marker_folder.discard()


def _reassemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reassemble records from whole files split on blank lines, using each ``Content-Length``."""
    warc_head = None
    chunks = []
    remaining_bytes = 0
    current_file = None
    for batch in batches:
        records = []
        for file_name, chunk in zip(
            *(column.to_pylist() for column in batch.columns), strict=True
        ):
            if warc_head is None:
                current_file = file_name
                warc_head = chunk.lstrip() or None
                length_match = (
                    warc_head
                    and warc_head.startswith(b"WARC/")
                    and _CONTENT_LENGTH.search(warc_head)
                )
                if warc_head and not length_match:
                    raise ValueError(
                        f"{current_file} has no record where one should start"
                    )
                chunks = []
                remaining_bytes = (
                    int(length_match[1]) + len(_BLANK_LINE) if warc_head else 0
                )
                continue
            chunks.append(chunk)
            remaining_bytes -= len(chunk) + len(_BLANK_LINE)
            if file_name != current_file or remaining_bytes < 0:
                raise ValueError(
                    f"{current_file} has a record of another length than it states"
                )
            # If the block ends in CRLF, those two bytes were consumed as part of the delimiter.
            if remaining_bytes in (0, 2):
                content = _BLANK_LINE.join(chunks) + _BLANK_LINE[:remaining_bytes]
                http_head, separator, payload = content.partition(_BLANK_LINE)
                records.append(
                    {
                        "head": warc_head,
                        "http_head": http_head + separator,
                        "payload": payload,
                    }
                )
                warc_head = None
        if records:
            yield pa.RecordBatch.from_pylist(records)
    if warc_head is not None:
        raise ValueError(f"{current_file} ends within a record")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the response and revisit records of the ``.warc.gz`` files in a folder.

    Each file is streamed by one task, so files may be of any size. A response's digest is
    recomputed from its payload, and a revisit's comes from its header. Corrupt files fail the job.
    """

    def extract_header(header: str) -> Column:
        pattern = rf"(?i)\n{header}:[ \t]*([^\r\n]*)"
        return F.nullif(
            F.regexp_extract(F.col("head").cast("string"), pattern, 1), F.lit("")
        )

    chunks = spark.read.text(
        path,
        lineSep=_BLANK_LINE.decode(),
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    ).select("_metadata.file_name", F.col("value").cast("binary"))
    fields = {name: extract_header(header) for name, header in FIELDS.items()}
    digest = F.when(
        fields["record_type"] == RESPONSE, sha1_base32("payload")
    ).otherwise(F.regexp_replace(F.upper(fields["payload_digest"]), "^SHA-?1:", ""))
    fields |= {"payload_digest": digest, "page_id": fields["page_id"].try_cast("long")}
    return (
        chunks.mapInArrow(
            _reassemble_records, "head binary, http_head binary, payload binary"
        )
        .select(
            *(value.alias(name) for name, value in fields.items()),
            "http_head",
            "payload",
        )
        .filter(F.col("record_type").isin(RESPONSE, REVISIT))
    )
