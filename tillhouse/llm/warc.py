"""Convert legacy ARC web archives to WARC, deduplicating repeated payloads.

ARC has no record IDs, types or digests, so they are derived here. The conversion is deterministic:
the same ARC files produce the same records regardless of task assignment or retries.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.archives import read_arc, write_records
from tillhouse.sources.scratch import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
# The base-32 alphabets used by Spark's conv and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def convert_arc(
    spark: SparkSession,
    arc_path: str,
    warc_path: str,
    min_revisit_bytes: int = 1000,
    precedence: Column | None = None,
    records_per_file: int = 10_000,
) -> None:
    """Convert every ARC record at ``arc_path`` and write a new directory of .warc.gz files."""
    records_df = build_warc_records(
        read_arc(spark, arc_path), min_revisit_bytes, precedence
    )
    write_records(records_df, warc_path, ".warc.gz", b"\r\n\r\n", records_per_file)


def build_warc_records(
    arc_df: DataFrame, min_revisit_bytes: int = 1000, precedence: Column | None = None
) -> DataFrame:
    """Return ``record_id``, ``record_type`` and the ``record`` bytes for each ``read_arc`` row.

    Version blocks map to warcinfo, HTTP responses to response, other captures to resource, and
    unparseable bytes to metadata describing the error. Complete responses with identical payloads
    of at least ``min_revisit_bytes`` are deduplicated: the one with the lowest ``precedence`` (by
    default the earliest) is kept, with ties broken by file and offset, and the rest become revisit
    records. A capture stored twice produces two records. Invalid dates default to the Unix epoch.
    Columns outside the ``read_arc`` schema are ignored.
    """
    fields_df = _derive_record_fields(arc_df).withColumn(
        "precedence", F.col("date") if precedence is None else precedence
    )
    is_dedup_candidate = (
        (F.col("record_type") == "response")
        & F.col("problem").isNull()
        & (F.length("payload") >= min_revisit_bytes)
    )
    first_capture = F.min(
        F.struct("precedence", "file", "offset", "record_id", "url", "date")
    )
    # Shuffle digests rather than payloads to find duplicates. Materializing gives the result a
    # known size, so Spark broadcasts it if small. Otherwise AQE handles skew from hot payloads.
    originals_df = materialize(
        fields_df.where(is_dedup_candidate)
        .groupBy(F.col("payload_sha1").alias("shared"))
        .agg(first_capture.alias("original"), F.count("*").alias("captures"))
        .where("captures > 1")
    )
    keyed_df = fields_df.withColumn(
        "shared",
        F.when(is_dedup_candidate, F.col("payload_sha1")).otherwise(F.col("record_id")),
    )
    is_revisit = F.col("original.record_id") != F.col("record_id")
    block = (
        F.when(is_revisit, F.col("http_head"))
        .when(
            F.col("url").isNull(),
            F.concat(F.lit("problem: "), "problem").cast("binary"),
        )
        .otherwise(F.concat("http_head", "payload"))
    )
    records_df = keyed_df.join(originals_df, "shared", "left").withColumns(
        {
            "block": block,
            "original": F.when(is_revisit, F.col("original")),
            "record_type": F.when(is_revisit, "revisit").otherwise(
                F.col("record_type")
            ),
        }
    )
    return records_df.withColumn("block_sha1", F.sha1("block")).select(
        "record_id",
        "record_type",
        F.concat(_build_header().cast("binary"), "block").alias("record"),
    )


def format_warc_digest(sha1_hex: Column | str) -> Column:
    """Format a hex SHA-1 as a WARC digest: ``sha1:`` followed by 32 Base32 characters."""
    chunks = [
        F.conv(F.substring(sha1_hex, start, 10), 16, 32) for start in range(1, 40, 10)
    ]
    digits = F.concat(*[F.lpad(chunk, 8, "0") for chunk in chunks])
    return F.concat(F.lit("sha1:"), F.translate(digits, _CONV_DIGITS, _BASE32_DIGITS))


def warc_digest_to_hex(warc_digest: Column | str) -> Column:
    """Convert a digest from ``format_warc_digest`` to lowercase hex without the prefix."""
    digits = F.translate(F.substring(warc_digest, 6, 32), _BASE32_DIGITS, _CONV_DIGITS)
    chunks = [
        F.conv(F.substring(digits, start, 8), 32, 16) for start in range(1, 32, 8)
    ]
    return F.lower(F.concat(*[F.lpad(chunk, 10, "0") for chunk in chunks]))


def _derive_record_fields(arc_df: DataFrame) -> DataFrame:
    source_location = F.concat_ws("#", "file", "offset").cast("binary")
    date_digits = F.rpad("archive_date", 14, "0")
    date = F.regexp_replace(
        date_digits, r"(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    record_type = (
        F.when(F.col("url").isNull(), "metadata")
        .when(F.col("url").startswith("filedesc://"), "warcinfo")
        .when(F.length("http_head") > 0, "response")
        .otherwise("resource")
    )
    return arc_df.select(
        *("file", "offset", "ip_address", "content_type", "problem"),
        *[
            F.coalesce(column, F.lit(b"")).alias(column)
            for column in ("http_head", "payload")
        ],
        F.regexp_replace("url", r"\s", "%20").alias("url"),
        _build_uuid5_urn(source_location).alias("record_id"),
        F.when(date.try_cast("timestamp").isNull(), UNKNOWN_DATE)
        .otherwise(date)
        .alias("date"),
        record_type.alias("record_type"),
    ).withColumn("payload_sha1", F.sha1("payload"))


def _build_uuid5_urn(name: Column) -> Column:
    """Build ``<urn:uuid:...>`` from the RFC 4122 UUIDv5 of ``name`` in the URL namespace."""
    digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    return F.regexp_replace(
        F.overlay(digest, variant, 17),
        r"(.{8})(.{4}).(.{3})(.{4})(.{12}).*",
        "<urn:uuid:$1-$2-5$3-$4-$5>",
    )


def _build_header() -> Column:
    """Build the WARC record header, including its trailing blank line. Null fields are omitted."""
    record_type = F.col("record_type")
    is_capture = record_type.isin("response", "revisit", "resource")
    declared_mime_type = F.when(
        F.col("content_type").contains("/"), F.col("content_type")
    )
    has_ip_address = ~F.col("ip_address").isin("-", "0", "0.0.0.0")
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.when(is_capture, F.col("url")),
        "WARC-IP-Address": F.when(is_capture & has_ip_address, F.col("ip_address")),
        "WARC-Profile": F.when(record_type == "revisit", REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.col("original.date"),
        "WARC-Truncated": F.when(F.col("problem") == "truncated", "unspecified"),
        "WARC-Payload-Digest": F.when(is_capture, format_warc_digest("payload_sha1")),
        "WARC-Block-Digest": format_warc_digest("block_sha1"),
        "Content-Type": F.when(
            F.length("http_head") > 0, "application/http; msgtype=response"
        )
        .when(record_type == "metadata", "application/warc-fields")
        .otherwise(F.coalesce(declared_mime_type, F.lit("application/octet-stream"))),
        "Content-Length": F.length("block").cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n"))
