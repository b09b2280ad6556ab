"""Ingest landed files into Bronze, loading each record exactly once.

The eight Bronze tables are partitions of one physical table, so a load reads the files once and
writes to all partitions atomically. Each file resumes after its last record already in Bronze, so
rerunning a load, or retrying after a failure at any point, creates no duplicates.
"""

import time
from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.bronze.audit import validate_documents
from tillhouse.bronze.drift import log_drift
from tillhouse.bronze.files import describe_files, read_documents
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.operators.ranking import get_latest_per_key
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import FEEDS, LOAD_METADATA_COLUMNS, Feed
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Store

BRONZE = "bronze"
LINEAGE_LOG = "file_lineage"
VALIDATION_LOG = "load_validation"
IN_PROGRESS = "IN_PROGRESS"
REWRITTEN_FILE_ERROR = (
    "Records that were loaded from this file have changed; land it under a new name"
)

_BRONZE_SCHEMA = (
    "table_name string, raw_data map<string,string>, ingestion_timestamp timestamp_ntz, "
    "source_file string, source_row bigint, file_timestamp timestamp_ntz, checksum string"
)
_ATTEMPT_SCHEMA = (
    "source_file string, file_checksum string, status string, error_message string, "
    "started_at timestamp_ntz"
)


def stored_documents(store: Store) -> DataFrame:
    """Read all Bronze records, partitioned by ``table_name``. Empty before the first load."""
    return store.read(BRONZE, _BRONZE_SCHEMA)


def get_completed_files(store: Store) -> DataFrame | None:
    """Return the path and timestamp of each fully loaded file, or None before the first load."""
    if not store.exists(LINEAGE_LOG):
        return None
    completed = store.read(LINEAGE_LOG).where(F.col("status") == "SUCCESS")
    return completed.select("source_file", "file_timestamp")


def get_file_status(store: Store) -> DataFrame:
    """Return the latest lineage row per file. A row left IN_PROGRESS marks an interrupted load."""
    lineage = store.read(LINEAGE_LOG).withColumn(
        "has_ended", F.col("status") != IN_PROGRESS
    )
    latest = get_latest_per_key(
        lineage, ["source_file"], ["attempt", "started_at", "has_ended"]
    )
    return latest.drop("has_ended")


def build_load_report(store: Store) -> DataFrame:
    """Report each file's latest attempt with its logged and actual Bronze row counts.

    ``rows_logged`` is less than ``rows_total`` if a load was interrupted after writing its records.
    """
    logged_counts = (
        store.read(LINEAGE_LOG)
        .groupBy("source_file")
        .agg(F.sum("rows_loaded").alias("sum"))
    )
    bronze_count = F.zeroifnull("count")
    return (
        get_file_status(store)
        .join(logged_counts, "source_file")
        .join(
            stored_documents(store).groupBy("source_file").count(),
            "source_file",
            "left",
        )
        .select(
            "source_file",
            "target_table",
            F.col("attempt").alias("attempts"),
            "status",
            "rows_loaded",
            F.when(F.col("status") == "FAILED", F.col("error_message")).alias(
                "error_message"
            ),
            F.zeroifnull("sum").alias("rows_logged"),
            bronze_count.alias("rows_total"),
            F.greatest(F.col("file_records") - bronze_count, F.lit(0)).alias(
                "rows_remaining"
            ),
        )
    )


def as_raw_table(documents: DataFrame, feed: Feed) -> DataFrame:
    """Project a feed's documents to its raw table schema. Fields missing from a file are null."""
    feed_docs = documents.where(F.col("table_name") == feed.bronze_table)
    if feed.keeps_documents:
        return feed_docs.withColumn("raw_data", F.to_json("raw_data")).drop(
            "table_name", "source_row"
        )
    return feed_docs.select(
        *[F.col("raw_data")[name].alias(name) for name in feed.fields],
        *LOAD_METADATA_COLUMNS
    )


def load_files(
    lines: DataFrame,
    store: Store,
    loaded_at: datetime,
    feeds: Iterable[str] = FEEDS,
    records_per_file: int | None = None,
) -> DataFrame:
    """Load the files of the given feeds, and return this load's lineage, one row per file.

    A file with more than ``records_per_file`` records remaining is marked PARTIAL and resumed by
    later loads. A file is marked FAILED, without blocking other files, if its header lacks a
    required column, a record is too large, or previously loaded records were changed or removed.
    Each attempt is logged as IN_PROGRESS before any data is written, and again with its outcome.
    Schema drift and validation results for the written rows are logged separately.
    """
    start_time = time.monotonic()
    attempts, loaded_docs = store_records(
        lines, store, loaded_at, feeds, records_per_file
    )
    ended_at = loaded_at + timedelta(seconds=time.monotonic() - start_time)
    lineage, _ = run_concurrently(
        store.spark,
        lambda: store.add_to_log(
            LINEAGE_LOG, _outcomes(attempts, loaded_docs, ended_at)
        ),
        lambda: store.add_to_log(VALIDATION_LOG, validate_documents(loaded_docs)),
    )
    return lineage


def store_records(
    lines: DataFrame,
    store: Store,
    loaded_at: datetime,
    feeds: Iterable[str],
    records_per_file: int | None,
) -> tuple[DataFrame, DataFrame]:
    """Run the write phase of ``load_files``: log attempts, append their records, and return both."""
    attempts = store.add_to_log(
        LINEAGE_LOG, _build_load_attempts(lines, feeds, store, loaded_at)
    )

    def append_to_bronze() -> DataFrame:
        with read_documents(
            lines, _plan_load_ranges(attempts, records_per_file)
        ) as documents:
            timestamped_docs = documents.withColumn(
                "ingestion_timestamp", timestamp_ntz_literal(loaded_at)
            )
            return store.append(BRONZE, timestamped_docs, partition_by=["table_name"])

    loaded_docs, _ = run_concurrently(
        store.spark,
        append_to_bronze,
        lambda: log_drift(attempts.where("is_new_file"), store, loaded_at),
    )
    return attempts, loaded_docs


def _build_load_attempts(
    lines: DataFrame, feeds: Iterable[str], store: Store, loaded_at: datetime
) -> DataFrame:
    """Build IN_PROGRESS lineage rows, with each file's existing Bronze row count in ``rows_total``."""
    is_valid = F.col("error_message").isNull()
    attempt_history = (
        store.read(LINEAGE_LOG, _ATTEMPT_SCHEMA)
        .groupBy("source_file")
        .agg(
            F.count_if(F.col("status") == IN_PROGRESS).alias("begun"),
            F.count_if(F.col("status") != IN_PROGRESS).alias("ended"),
            F.min(F.when(is_valid, F.col("started_at"))).alias("since"),
            F.collect_set(F.when(is_valid, F.col("file_checksum"))).alias("versions"),
        )
    )
    files = describe_files(lines, feeds).join(attempt_history, "source_file", "left")
    null_bigint = F.lit(None).cast("bigint")
    if store.exists(LINEAGE_LOG):
        files = _with_progress(materialize(files), lines, store)
    else:
        files = files.withColumn("rows_total", null_bigint)
    return files.withColumns(
        {
            "attempt": F.zeroifnull("begun") + 1,
            "is_new_file": F.zeroifnull("ended") == 0,
            "rows_total": F.zeroifnull("rows_total"),
            "rows_loaded": null_bigint,
            "first_row": null_bigint,
            "last_row": null_bigint,
            "status": F.lit(IN_PROGRESS),
            "started_at": timestamp_ntz_literal(loaded_at),
            "ended_at": F.lit(None).cast("timestamp_ntz"),
        }
    ).drop(*attempt_history.columns[1:])


def _with_progress(files: DataFrame, lines: DataFrame, store: Store) -> DataFrame:
    """Add each file's Bronze row count as ``rows_total`` and set an error on rewritten files."""
    if files.where(F.col("since").isNotNull()).isEmpty():
        # Bronze gains a directory with every load, so skip listing it when all files are new.
        return files.withColumn("rows_total", F.lit(None).cast("bigint"))
    has_changed = F.size(F.array_remove("versions", F.col("file_checksum"))) > 0
    since, any_changed = files.agg(F.min("since"), F.bool_or(has_changed)).first()
    # No record predates its file's first error-free attempt, so older loads can be skipped.
    bronze_docs = stored_documents(store).where(
        F.col("ingestion_timestamp") >= timestamp_ntz_literal(since)
    )
    progress = bronze_docs.groupBy("source_file").agg(
        F.max("source_row").alias("rows_total")
    )
    files = files.join(progress, "source_file", "left")
    if not any_changed:
        return files
    rewritten = _find_rewritten_files(
        files.where(has_changed & (F.col("rows_total") > 0)), lines, bronze_docs
    )
    return (
        files.join(
            rewritten.withColumn("reason", F.lit(REWRITTEN_FILE_ERROR)),
            "source_file",
            "left",
        )
        .withColumn("error_message", F.coalesce("error_message", "reason"))
        .drop("reason")
    )


def _find_rewritten_files(
    changed_files: DataFrame, lines: DataFrame, bronze_docs: DataFrame
) -> DataFrame:
    """Return files whose changes were not append-only: a loaded record was edited, moved or removed."""
    loaded_ranges = materialize(
        changed_files.withColumns(
            {"first_row": F.lit(1), "last_row": F.col("rows_total")}
        )
    )
    with read_documents(lines, loaded_ranges) as source_docs:
        unmatched_docs = bronze_docs.join(loaded_ranges, "source_file", "semi").join(
            source_docs, ["source_file", "source_row", "checksum"], "anti"
        )
        return materialize(unmatched_docs.select("source_file").distinct())


def _plan_load_ranges(attempts: DataFrame, records_per_file: int | None) -> DataFrame:
    """Return valid files that have records remaining, with the row range to load from each."""
    loaded_count = F.col("rows_total")
    total_count = F.col("file_records")
    last_row = (
        total_count
        if records_per_file is None
        else F.least(total_count, loaded_count + records_per_file)
    )
    return attempts.where(
        F.col("error_message").isNull() & (loaded_count < total_count)
    ).withColumns({"first_row": loaded_count + 1, "last_row": last_row})


def _outcomes(
    attempts: DataFrame, loaded_docs: DataFrame, ended_at: datetime
) -> DataFrame:
    """Return the attempts with their actual row counts, row ranges, final status and end time."""
    load_stats = loaded_docs.groupBy("source_file").agg(
        F.count("*").alias("rows_loaded"),
        F.min("source_row").alias("first_row"),
        F.max("source_row").alias("last_row"),
    )
    rows_total = F.coalesce("last_row", "rows_total")
    status = (
        F.when(F.col("error_message").isNotNull(), "FAILED")
        .when(rows_total < F.col("file_records"), "PARTIAL")
        .otherwise("SUCCESS")
    )
    return (
        attempts.drop("rows_loaded", "first_row", "last_row")
        .join(load_stats, "source_file", "left")
        .withColumns(
            {
                "rows_loaded": F.zeroifnull("rows_loaded"),
                "rows_total": rows_total,
                "status": status,
            }
        )
        .withColumn("ended_at", timestamp_ntz_literal(ended_at))
        .select(*attempts.columns)
    )
