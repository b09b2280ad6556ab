"""Repairs for stored tables corrupted outside the normal builds. Both are safe to rerun."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import ZIP_LENGTH, zip_prefix
from tillhouse.plans.catalog import SILVER_TABLES
from tillhouse.sources.feeds import LOAD_ORDER_COLUMNS
from tillhouse.sources.store import Store


def delete_duplicates(
    store: Store, table: str, key: str, cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on ``key``, keeping the latest row and counting the rest in ``removed_rows``.

    Rows with a null key cannot be matched, so all are retained. Returns the repaired table.
    """
    df = store.read(table).drop("removed_rows")
    deduplicated = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.max_by(F.struct(*df.columns), F.struct(*LOAD_ORDER_COLUMNS)).alias(
                "newest"
            ),
            (F.count("*") - 1).alias("removed_rows"),
        )
        .select("newest.*", "removed_rows")
    )
    null_key_rows = df.where(F.col(key).isNull()).withColumn("removed_rows", F.lit(0))
    return store.overwrite(table, deduplicated.unionByName(null_key_rows), cluster_by)


def pad_short_zips(store: Store, table: str, column: str) -> DataFrame:
    """Left-pad short zip codes with zeros, flagging the affected rows in ``was_repaired``.

    Longer zip codes are not truncated. Returns the repaired table.
    """
    is_short = (F.length(column) < ZIP_LENGTH).eqNullSafe(True)
    padded = F.when(is_short, zip_prefix(column)).otherwise(F.col(column))
    repaired = store.read(table).withColumns({column: padded, "was_repaired": is_short})
    return store.overwrite(table, repaired)


def repair_silver(store: Store) -> None:
    """Apply both repairs to Silver, so that the next run starts from clean tables."""
    delete_duplicates(
        store, "silver_orders", "order_id", SILVER_TABLES["silver_orders"].cluster_by
    )
    pad_short_zips(store, "silver_customers", "customer_zip_code_prefix")
