"""Running sales totals per seller, from a stream of order lines and their corrections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.numbers import money, money_sum
from tillhouse.silver.tables import order_items
from tillhouse.sources.feeds import LOAD_ORDER_COLUMNS
from tillhouse.sources.scratch import materialized
from tillhouse.sources.store import Store
from tillhouse.streaming.runner import start_stream

SELLER_TOTALS_TABLE = "seller_totals"
CURRENT_LINES_TABLE = "seller_totals_lines"

_LINE_KEY = ["order_id", "order_item_id"]
_LINE_COLUMNS = [*_LINE_KEY, "seller_id", "price", *LOAD_ORDER_COLUMNS]
_TOTALS_SCHEMA = (
    "seller_id string, total_orders bigint, total_items_sold bigint, "
    "total_revenue decimal(18,2), batch_id bigint"
)


def track_seller_totals(
    raw_order_items: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that incrementally updates seller totals with each micro-batch's delta.

    A correction can change a line's price or seller arbitrarily late, so the current version of
    every line is also stored. All three totals are additive across orders, so the delta is
    computed from the affected orders only, rather than from all of a seller's lines.

    Totals are written before lines and include the batch ID, which makes retries idempotent: a
    batch replayed after a failure between the writes computes the same delta and skips the totals.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = order_items(batch_df).select(
            *_LINE_COLUMNS, F.lit(0).alias("was_current")
        )
        with materialized(lines_df) as incoming_df:
            if store.exists(CURRENT_LINES_TABLE):
                existing_df = store.read_matching(
                    CURRENT_LINES_TABLE, incoming_df, ["order_id"]
                )
                with materialized(
                    _resolve_line_versions(existing_df, incoming_df)
                ) as versions_df:
                    _upsert_totals_and_lines(store, versions_df, batch_id)
            else:
                _upsert_totals_and_lines(
                    store, incoming_df.withColumn("is_current", F.lit(1)), batch_id
                )

    return start_stream(
        raw_order_items, store, SELLER_TOTALS_TABLE, process_batch, trigger_interval
    )


def read_seller_totals(store: Store) -> DataFrame:
    """Return order, item and revenue totals for each seller with at least one current line."""
    return (
        store.read(SELLER_TOTALS_TABLE, _TOTALS_SCHEMA)
        .where("total_items_sold > 0")
        .drop("batch_id")
    )


def _resolve_line_versions(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Union existing and incoming order lines, flagged with ``was_current`` and ``is_current``."""
    versions_df = existing_df.withColumn("was_current", F.lit(1)).unionByName(
        incoming_df
    )
    recency_window = Window.partitionBy(_LINE_KEY).orderBy(
        *map(F.desc, [*LOAD_ORDER_COLUMNS, "was_current"])
    )
    return versions_df.withColumn(
        "is_current", (F.row_number().over(recency_window) == 1).cast("int")
    )


def _upsert_totals_and_lines(
    store: Store, versions_df: DataFrame, batch_id: int
) -> None:
    item_delta = F.col("is_current") - F.col("was_current")
    if store.exists(SELLER_TOTALS_TABLE):
        previous_totals_df = store.read_matching(
            SELLER_TOTALS_TABLE, versions_df, ["seller_id"]
        )
    else:
        previous_totals_df = store.read(SELLER_TOTALS_TABLE, _TOTALS_SCHEMA)
    totals_df = (
        versions_df.dropna(subset="seller_id")
        .groupBy("seller_id", "order_id")
        .agg(
            (F.max("is_current") - F.max("was_current")).alias("orders"),
            F.sum(item_delta).alias("items"),
            money_sum(item_delta * F.col("price")).alias("revenue"),
        )
        .groupBy("seller_id")
        .agg(*[F.sum(name).alias(name) for name in ("orders", "items", "revenue")])
        .join(previous_totals_df, "seller_id", "left")
        .where(~F.col("batch_id").eqNullSafe(batch_id))
        .select(
            "seller_id",
            (F.zeroifnull("total_orders") + F.col("orders")).alias("total_orders"),
            (F.zeroifnull("total_items_sold") + F.col("items")).alias(
                "total_items_sold"
            ),
            money(F.zeroifnull("total_revenue") + F.col("revenue")).alias(
                "total_revenue"
            ),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
    )
    store.upsert(SELLER_TOTALS_TABLE, totals_df, ["seller_id"])
    store.upsert(
        CURRENT_LINES_TABLE,
        versions_df.where(item_delta > 0).select(*_LINE_COLUMNS),
        _LINE_KEY,
    )
