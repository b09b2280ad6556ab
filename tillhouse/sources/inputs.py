"""Schemas and readers for the warehouse's Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.feeds import FEEDS, Feed

LOOKUP_TABLES = ("state_names", "category_translation")
# Moved files keep their modification time, and the default maxFileAge would skip any that are
# more than a week older than the latest file.
STREAM_READ_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


def _build_raw_schema(feed: Feed) -> str:
    if feed.keeps_documents:
        return (
            "raw_data string, ingestion_timestamp timestamp_ntz, source_file string, "
            "file_timestamp timestamp_ntz, checksum string"
        )
    return "".join(f"{field} string, " for field in feed.fields) + (
        "ingestion_timestamp timestamp_ntz, source_file string, source_row bigint, "
        "file_timestamp timestamp_ntz"
    )


INPUT_SCHEMAS = {
    **{feed.raw_table: _build_raw_schema(feed) for feed in FEEDS.values()},
    "landing_lines": (
        "source_file string, line_number bigint, line_text string, file_timestamp timestamp_ntz"
    ),
    "query_history": (
        "query_id bigint, start_time timestamp_ntz, warehouse_name string, warehouse_size string, "
        "query_tag string, total_elapsed_time bigint, queued_overload_time bigint, "
        "query_load_percent int, credits_used double"
    ),
    "state_names": "state_code string, state_name string",
    "category_translation": "product_category_name string, product_category_name_english string",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_input(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the schema of input table ``name``."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).options(**STREAM_READ_OPTIONS)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)
