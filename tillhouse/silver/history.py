"""Customer address history as a type 2 slowly changing dimension (SCD2)."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.operators.changes import first_versions, version_changes
from tillhouse.operators.ranking import get_latest_per_key
from tillhouse.silver.tables import standardize_customer_records
from tillhouse.sources.feeds import LOAD_ORDER_COLUMNS
from tillhouse.sources.store import Store

CUSTOMER_HISTORY_TABLE = "customer_history"


def snapshot_customers(
    store: Store, raw_customers: DataFrame, run_time: datetime
) -> None:
    """Update the history table with a snapshot of the customers as of ``run_time``.

    An account whose latest record has a null ``customer_unique_id`` is treated as deleted, and
    its current version is closed. Only changed versions are written.
    """
    as_of_df = raw_customers.where(
        F.col("customer_id").isNotNull()
        & (F.col("ingestion_timestamp") <= timestamp_ntz_literal(run_time))
    )
    source_df = (
        get_latest_per_key(
            standardize_customer_records(as_of_df), ["customer_id"], LOAD_ORDER_COLUMNS
        )
        .where(F.col("customer_unique_id").isNotNull())
        .drop("is_missing_city", "source_file", "source_row")
    )
    if store.exists(CUSTOMER_HISTORY_TABLE):
        history_df = store.read(CUSTOMER_HISTORY_TABLE)
        changes_df = version_changes(
            history_df, source_df, "customer_id", "ingestion_timestamp", run_time
        )
    else:
        changes_df = first_versions(source_df, "ingestion_timestamp")
    store.upsert(CUSTOMER_HISTORY_TABLE, changes_df, ["customer_id", "valid_from"])


def read_customer_history(store: Store) -> DataFrame:
    """Return all customer versions, with ``is_current`` flagging the open-ended ones."""
    return store.read(CUSTOMER_HISTORY_TABLE).withColumn(
        "is_current", F.col("valid_to").isNull()
    )
