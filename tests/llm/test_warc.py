"""Tests for ARC-to-WARC conversion, using synthetic archives and simulated corruption."""

import gzip
import uuid
import zlib
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import collect_by_key, collect_records, collect_rows
from tillhouse.llm.archives import read_arc, read_warc
from tillhouse.llm.warc import (
    REVISIT_PROFILE,
    UNKNOWN_DATE,
    convert_arc,
    warc_digest_to_hex,
)

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# Contains every byte value, plus lines that resemble ARC and WARC headers.
EDGE_CASE_PAYLOAD = (
    bytes(range(256)) * 4 + b"\nhttp://x 1 19990101000000 a/b 5\n\r\n\r\nWARC/1.1\r\n"
)


def arc_record(
    version: int, url: str, content: bytes, date="19961104142103", kind="text/html"
):
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 a.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.7 {date} {kind}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def version_block(version: int) -> bytes:
    return arc_record(
        version, "filedesc://a.arc", b"%d 0 test\nURL\n" % version, kind="text/plain"
    )


def digest(content: bytes) -> str:
    return "sha1:" + b32encode(sha1(content).digest()).decode()


@pytest.fixture
def convert(spark, tmp_path):
    def convert_and_read(files: dict[str, bytes], **options):
        (tmp_path / "arc").mkdir()
        for name, content in files.items():
            (tmp_path / "arc" / name).write_bytes(content)
        convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), **options)
        records = collect_records(read_warc(spark, str(tmp_path / "warc")))
        return [{**dict(record["headers"]), **record} for record in records]

    return convert_and_read


@pytest.mark.parametrize("version, pack", [(1, bytes), (2, gzip.compress)])
def test_converts_each_arc_version_with_ids_dates_types_and_digests(
    convert, tmp_path, version, pack
):
    arc_records = [
        version_block(version),
        arc_record(
            version,
            "http://example.org/a b",
            HTTP_HEADER + EDGE_CASE_PAYLOAD,
            kind="text/html; charset=x",
        ),
        arc_record(
            version, "dns:example.org", b"192.0.2.7", "199602301200", "text/dns"
        ),
        arc_record(version, "http://example.org/empty", b"", kind="no-type"),
    ]
    warcinfo, page, dns_lookup, empty = convert(
        {"a.arc": b"".join(map(pack, arc_records))}
    )
    record_types = [
        (record["warc-type"], record["content-type"])
        for record in (warcinfo, page, dns_lookup, empty)
    ]
    assert record_types == [
        ("warcinfo", "text/plain"),
        ("response", "application/http; msgtype=response"),
        ("resource", "text/dns"),
        ("resource", "application/octet-stream"),
    ]
    assert (page["http_head"], page["payload"], empty["payload"]) == (
        HTTP_HEADER,
        EDGE_CASE_PAYLOAD,
        b"",
    )
    assert dns_lookup["warc-date"] == UNKNOWN_DATE

    source_uri = f"file:{tmp_path}/arc/a.arc#{len(arc_records[0])}"
    expected_header = [
        "WARC/1.1",
        "WARC-Type: response",
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, source_uri).urn}>",
        "WARC-Date: 1996-11-04T14:21:03Z",
        "WARC-Target-URI: http://example.org/a%20b",
        "WARC-IP-Address: 192.0.2.7",
        f"WARC-Payload-Digest: {digest(EDGE_CASE_PAYLOAD)}",
        f"WARC-Block-Digest: {digest(HTTP_HEADER + EDGE_CASE_PAYLOAD)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(HTTP_HEADER + EDGE_CASE_PAYLOAD)}",
    ]
    [output_file] = (tmp_path / "warc").glob("part-*")
    record_bytes = gzip.decompress(output_file.read_bytes())[
        page["offset"] : dns_lookup["offset"]
    ]
    assert (
        record_bytes
        == "\r\n".join(expected_header).encode()
        + b"\r\n\r\n"
        + HTTP_HEADER
        + EDGE_CASE_PAYLOAD
        + b"\r\n\r\n"
    )


def test_large_duplicate_payloads_become_revisits_of_earliest_capture_across_files(
    convert,
):
    def make_capture(name: str, size: int, year: int) -> bytes:
        return arc_record(
            1,
            f"http://example.org/{name}",
            HTTP_HEADER + b"x" * size,
            f"{year}0101000000",
        )

    files = {
        "a.arc": make_capture("late", 1000, 1999) + make_capture("small", 999, 1999),
        "b.arc": make_capture("early", 1000, 1997)
        + make_capture("small-too", 999, 1997),
    }
    records = {
        record["warc-target-uri"].rpartition("/")[2]: record
        for record in convert(files)
    }
    revisit = records.pop("late")
    original = records["early"]
    assert [record["warc-type"] for record in records.values()] == ["response"] * 3
    assert (revisit["warc-type"], revisit["warc-profile"]) == (
        "revisit",
        REVISIT_PROFILE,
    )
    assert (revisit["http_head"], revisit["payload"]) == (HTTP_HEADER, b"")
    assert (
        revisit["warc-payload-digest"]
        == original["warc-payload-digest"]
        == digest(b"x" * 1000)
    )
    assert revisit["warc-refers-to"] == original["warc-record-id"]
    assert revisit["warc-refers-to-date"] == original["warc-date"]


def test_reports_corruption_without_dropping_valid_records(spark, convert, tmp_path):
    valid_record = arc_record(1, "http://example.org/", HTTP_HEADER + b"whole")
    files = {
        "junk.arc": valid_record
        + b"\xff not\na header\n"
        + valid_record
        + valid_record[:-4],
        "cut.arc.gz": gzip.compress(valid_record) + gzip.compress(valid_record)[:20],
        "empty.arc": b"",
    }
    records = convert(files)
    actual = [
        (record["warc-type"], record["payload"], "warc-truncated" in record)
        for record in records
    ]
    assert sorted(actual) == [
        ("metadata", b"problem: broken compression", False),
        ("metadata", b"problem: unreadable header", False),
        ("response", b"wh", True),
        *[("response", b"whole", False)] * 3,
    ]
    assert len({record["warc-record-id"] for record in records}) == 6
    problem_counts_df = (
        read_arc(spark, str(tmp_path / "arc")).groupBy("problem").count()
    )
    assert collect_by_key(problem_counts_df, "problem", "count")[None] == 3


def gzip_members(compressed: bytes) -> list[bytes]:
    members = []
    while compressed:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(compressed))
        assert decompressor.eof
        compressed = decompressor.unused_data
    return members


def test_writes_warc_gz_files_with_one_gzip_member_per_record(convert, tmp_path):
    payloads = [b"", EDGE_CASE_PAYLOAD, b"x" * (17 << 20), b"\0", b"last"]
    arc = b"".join(
        arc_record(1, "http://example.org/", HTTP_HEADER + payload)
        for payload in payloads
    )
    records = convert({"a.arc": arc}, records_per_file=2)
    assert sorted(record["payload"] for record in records) == sorted(payloads)

    files = sorted((tmp_path / "warc").glob("part-*"))
    assert [file.suffixes for file in files] == [[".warc", ".gz"]] * 3
    members = [member for file in files for member in gzip_members(file.read_bytes())]
    assert members.pop(3) == b""
    for member, payload in zip(members, payloads, strict=True):
        assert member.startswith(b"WARC/1.1\r\n") and member.endswith(
            HTTP_HEADER + payload + b"\r\n\r\n"
        )


def test_empty_directory_produces_no_records(convert):
    assert convert({}) == []


def test_truncated_warc_record_raises(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"WARC/1.0\r\nContent-Length: 9\r\n\r\nshort")
    with pytest.raises(PySparkException, match="No whole WARC record"):
        read_warc(spark, str(tmp_path)).collect()


def test_converts_labelled_digest_to_hex(spark):
    result_df = spark.range(1).select(warc_digest_to_hex(F.lit(digest(b"a"))))
    assert collect_rows(result_df) == [(sha1(b"a").hexdigest(),)]
