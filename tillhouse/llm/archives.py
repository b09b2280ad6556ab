"""Read ARC and WARC files into DataFrames, and write records to archive files.

See Burner and Kahle, "Arc File Format" (1996), and ISO 28500. Neither format is splittable, so
each task processes whole files: Spark loads a file's raw bytes (up to 2 GB), and its records are
decompressed in batches of a few megabytes. Files may be uncompressed or gzipped per file or record.
"""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.tasks import BATCH_BYTES, Columns, map_partitions, map_text_batches
from tillhouse.sources.paths import SharedPath

# ARC record header patterns by version. Legacy crawlers left spaces in URLs and content types.
_ARC_START = rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{12,17}) (?P<type>.*?)"
_ARC_HEADERS = {
    1: re.compile(_ARC_START + rb" ?(?<!\S)(?P<length>\d{1,10})\r?\n"),
    2: re.compile(
        _ARC_START + rb" (?:\d{1,3}|-) \S+ \S+ \d+ \S+ (?P<length>\d{1,10})\r?\n"
    ),
}
_MAX_HEADER_BYTES = 1 << 16
_HTTP_HEAD = re.compile(rb"HTTP/\d.*?\n\r?\n", re.DOTALL)
_ARC_SCHEMA = (
    "offset long, arc_version int, url string, ip_address string, archive_date string, "
    "content_type string, http_head binary, payload binary, problem string"
)
_WARC_SCHEMA = (
    "offset long, headers map<string, string>, http_head binary, payload binary"
)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ARC files at ``path`` into one row per record, including version blocks.

    Columns are ``file``, the uncompressed byte ``offset``, ``arc_version``, the header's ``url``,
    ``ip_address``, ``archive_date`` and ``content_type``, and the content as ``http_head`` (empty
    unless it is an HTTP response) and ``payload``. Corrupt input never fails the job: truncated
    records, invalid bytes between records and gzip errors each yield a row with ``problem`` set.
    """
    return _read_archives(spark, path, _parse_arc_records, _ARC_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files at ``path`` into one row per record.

    Columns are ``file``, ``offset``, ``headers`` (lowercase keys), ``http_head`` and ``payload``.
    Files are expected to be well formed, so a malformed or truncated record raises an error.
    """
    return _read_archives(spark, path, _parse_warc_records, _WARC_SCHEMA)


def write_records(
    records: DataFrame, path: str, suffix: str, terminator: bytes, records_per_file: int
) -> None:
    """Write the binary ``record`` column to a new directory of files ending in ``suffix``.

    Each record and its ``terminator`` form one gzip member, so replay tools can seek to any record.
    Spark's text writer preserves raw bytes, commits atomically and supports any file system.
    """
    df = records.select(F.col("record").alias("text"))
    members = map_text_batches(df, partial(_gzip_members, terminator), "member binary")
    writer = members.select(F.col("member").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        path, "none", lineSep="\0"
    )
    SharedPath(records.sparkSession, path).change_suffixes(".txt", suffix)


def _gzip_members(terminator: bytes, batch: pa.RecordBatch) -> Columns:
    """Gzip each record and strip the final zero byte, which the writer restores as its separator.

    This is the most significant byte of the uncompressed size (ISIZE). If it is nonzero (16 MiB
    or more), an empty gzip member is appended so there is still a zero byte to strip.
    """
    compress = partial(gzip.compress, compresslevel=1, mtime=0)
    members = []
    for record in batch["text"].to_numpy(zero_copy_only=False):
        member = compress(record + terminator)
        members.append((member + compress(b"") if member[-1] else member)[:-1])
    return (members,)


def _read_archives(
    spark: SparkSession, path: str, parse: Callable, schema: str
) -> DataFrame:
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    df = files.select("path", "content")
    return map_partitions(df, partial(_parse_archives, parse), f"file string, {schema}")


def _parse_archives(
    parse: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for path, content in (row for batch in batches for row in zip(*batch.columns)):
        file_path = path.as_py()
        raw_bytes = content.as_py()
        stream = io.BytesIO(raw_bytes)
        if raw_bytes.startswith(b"\x1f\x8b"):
            stream = gzip.GzipFile(fileobj=stream)
        records = []
        for record in parse(stream):
            if records and record[0] - records[0][1] > BATCH_BYTES:
                yield map(list, zip(*records))
                records = []
            records.append((file_path, *record))
        if records:
            yield map(list, zip(*records))


def _parse_arc_records(stream: BinaryIO) -> Iterator[tuple]:
    version, offset, in_corrupt_region = 1, 0, False
    try:
        while line := stream.readline(_MAX_HEADER_BYTES):
            if line.startswith(b"filedesc://"):
                version = 2 if _ARC_HEADERS[2].fullmatch(line) else 1
            if header := _ARC_HEADERS[version].fullmatch(line):
                content = stream.read(int(header["length"]))
                fields = [
                    _decode_field(header[name])
                    for name in ("url", "ip", "date", "type")
                ]
                content_parts = _split_http(
                    content, fields[0].lower().startswith("http")
                )
                error = "truncated" if len(content) < int(header["length"]) else None
                yield offset, version, *fields, *content_parts, error
                offset, in_corrupt_region = offset + len(content), False
            elif line.strip() and not in_corrupt_region:
                yield offset, version, None, None, None, None, b"", b"", "unreadable header"
                in_corrupt_region = True
            offset += len(line)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield offset, version, None, None, None, None, b"", b"", "broken compression"


def _parse_warc_records(stream: BinaryIO) -> Iterator[tuple]:
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        offset = stream.tell() - len(line)
        header_lines = []
        while (field := stream.readline()).strip():
            header_lines.append(field)
        unfolded_headers = re.sub(
            r"\r?\n[ \t]+", " ", _decode_field(b"".join(header_lines))
        )
        fields = (
            field.partition(":") for field in unfolded_headers.split("\n") if field
        )
        headers = {name.lower(): value.strip() for name, _, value in fields}
        length = int(headers.get("content-length", -1))
        if (
            not line.startswith(b"WARC/")
            or len(block := stream.read(max(length, 0))) != length
        ):
            raise ValueError(f"No whole WARC record at byte {offset}")
        is_http = headers.get("content-type", "").startswith("application/http")
        yield offset, list(headers.items()), *_split_http(block, is_http)


def _split_http(content: bytes, is_http: bool) -> tuple[bytes, bytes]:
    head_match = _HTTP_HEAD.match(content) if is_http else None
    return (
        (head_match[0], content[head_match.end() :]) if head_match else (b"", content)
    )


def _decode_field(field: bytes) -> str:
    try:
        return field.decode()
    except UnicodeDecodeError:
        return field.decode("latin-1")
