"""Sales dashboard metrics, with optional filters."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label
from tillhouse.functions.numbers import ratio
from tillhouse.measures.api import summarize
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.periods import fill_date_gaps
from tillhouse.operators.ranking import get_top_n
from tillhouse.reports.lookups import with_category, with_customer

NO_FILTER = "all"
# The grouping column of each panel, and the display limits for states and installments.
PANELS = (
    "customer_state",
    "order_status",
    "payment_type",
    "avg_review_score",
    "max_installments",
)
MAX_STATES_SHOWN = 10
MAX_INSTALLMENTS_SHOWN = 12


@dataclass(frozen=True)
class OrderFilter:
    """Order filter criteria. Date bounds are inclusive, and empty fields apply no filter."""

    first_day: date | None = None
    last_day: date | None = None
    statuses: Sequence[str] = ()
    states: Sequence[str] = ()

    def in_year(self, year: int) -> "OrderFilter":
        """Return a copy of this filter with the date range set to all of ``year``."""
        return replace(self, first_day=date(year, 1, 1), last_day=date(year, 12, 31))

    def covers_day(self) -> Column:
        order_date = F.col("order_date_key")
        in_range = F.lit(True)
        if self.first_day:
            in_range &= order_date >= self.first_day
        if self.last_day:
            in_range &= order_date <= self.last_day
        return in_range

    def orders(self, fact_orders: DataFrame) -> DataFrame:
        """Filter orders by date range and status, ignoring the customer state filter."""
        return _filter_by_values(fact_orders, "order_status", self.statuses).where(
            self.covers_day()
        )

    def customers(self, dim_customers: DataFrame) -> DataFrame:
        return _filter_by_values(dim_customers, "customer_state", self.states)

    def select(
        self, fact_orders: DataFrame, dim_customers: DataFrame, *attributes: str
    ) -> DataFrame:
        """Return matching orders with the given customer attributes, joining only when needed."""
        orders = self.orders(fact_orders)
        has_state_filter = _is_filter_active(self.states)
        if not attributes and not has_state_filter:
            return orders
        how = "inner" if has_state_filter else "left"
        return with_customer(
            orders, self.customers(dim_customers), *attributes, how=how
        )


def _is_filter_active(values: Sequence[str]) -> bool:
    return bool(values) and NO_FILTER not in values


def _filter_by_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    return df.where(F.col(column).isin(*values)) if _is_filter_active(values) else df


def _get_matching_filter_values(column: str) -> Column:
    """Explode each row into the ``column`` filter values that match it, including ``NO_FILTER``."""
    value = F.col(column)
    is_selectable = ~value.isin("", NO_FILTER)
    return F.explode(
        F.when(is_selectable, F.array(F.lit(NO_FILTER), value)).otherwise(
            F.lit([NO_FILTER])
        )
    )


def compute_kpi_cube(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Compute KPIs for every combination of state and status filter that matches an order.

    Revenue here is the billed value. Orders are pre-aggregated to one row per customer and status
    filter, which avoids join skew and makes the row count a distinct customer count.
    """
    customer_totals = (
        fact_orders.withColumn(
            "status_filter", _get_matching_filter_values("order_status")
        )
        .groupBy("customer_key", "status_filter")
        .agg(
            F.sum("total_value").alias("billed"),
            F.count("*").alias("orders"),
            F.sum("avg_review_score").alias("scores"),
        )
    )
    totals_with_state = with_customer(
        customer_totals, dim_customers, "customer_state", how="left"
    )
    return summarize(
        totals_with_state.withColumn(
            "state_filter", _get_matching_filter_values("customer_state")
        ),
        ["state_filter", "status_filter"],
        total_revenue=F.sum("billed"),
        total_orders=F.sum("orders"),
        total_customers=F.count("*"),
        avg_review_score=ratio(F.sum("scores"), F.sum("orders")),
    )


def compute_kpi_cards(
    selected_orders: DataFrame, by: Sequence[Column] = ()
) -> DataFrame:
    """Compute order count, revenue, unique customers and mean review score for filtered orders."""
    return summarize(
        selected_orders,
        by,
        order_count="total_orders",
        revenue="total_revenue",
        unique_customers=F.count_distinct("customer_unique_id"),
        avg_review_score="avg_review_score",
    )


def compute_monthly_trend(selected_orders: DataFrame) -> DataFrame:
    """Compute monthly KPIs from the first selected order to the last, including empty months."""
    dated_orders = selected_orders.dropna(subset="order_date_key")
    monthly_kpis = compute_kpi_cards(
        dated_orders, [F.trunc("order_date_key", "month").alias("month")]
    )
    return (
        fill_date_gaps(monthly_kpis, "month", "month")
        .fillna(0, ["order_count", "revenue", "unique_customers"])
        .select(F.last_day("month").alias("month_end"), *monthly_kpis.columns[1:])
    )


def compute_billed_trend(orders: DataFrame) -> DataFrame:
    """Compute billed value and order count by month of year, omitting months with no orders."""
    order_date = F.col("order_date_key")
    return summarize(
        orders,
        [
            F.month(order_date).alias("month_number"),
            F.monthname(order_date).alias("month_name"),
        ],
        item_value=F.sum("total_value"),
        order_count="total_orders",
    )


def compute_page_panels(
    fact_orders: DataFrame,
    dim_customers: DataFrame,
    order_filter: OrderFilter,
    trend_year: int,
) -> DataFrame:
    """Compute order count and value for each dashboard ``panel`` and ``bucket`` in one scan.

    The ``month`` panel covers all of ``trend_year`` instead of the filter's date range. Only the
    top states by revenue and the lowest installment counts are returned.
    """
    in_range = order_filter.covers_day()
    in_year = order_filter.in_year(trend_year).covers_day()
    all_dates_filter = replace(order_filter, first_day=None, last_day=None)
    orders = all_dates_filter.select(
        fact_orders.where(in_range | in_year), dim_customers, "customer_state"
    )
    amount_columns = ["payment_value", "total_value"]
    buckets = orders.select(
        *amount_columns,
        F.when(in_year, month_label("order_date_key")).alias("month"),
        *[F.when(in_range, F.col(name).cast("string")).alias(name) for name in PANELS],
    ).unpivot(amount_columns, None, "panel", "bucket")
    totals = summarize(
        buckets.dropna(subset="bucket"),
        ["panel", "bucket"],
        order_count="total_orders",
        revenue="total_revenue",
        item_value=F.sum("total_value"),
        avg_order_value="average_order_value",
    )
    is_state_panel = F.col("panel") == "customer_state"
    sort_key = F.when(is_state_panel, -F.col("revenue")).otherwise(
        F.col("bucket").try_cast("int")
    )
    rank = F.row_number().over(Window.partitionBy("panel").orderBy(sort_key, "bucket"))
    is_shown = (
        F.when(is_state_panel, rank <= MAX_STATES_SHOWN)
        .when(F.col("panel") == "max_installments", rank <= MAX_INSTALLMENTS_SHOWN)
        .otherwise(True)
    )
    return totals.withColumn("is_shown", is_shown).where("is_shown").drop("is_shown")


def get_top_categories(
    selected_orders: DataFrame,
    fact_order_items: DataFrame,
    dim_products: DataFrame,
    limit: int = 10,
) -> DataFrame:
    """Return the top categories by item revenue for the selected orders."""
    items = join_lookup(
        fact_order_items, selected_orders.select("order_id"), "order_id", "semi"
    )
    categories = summarize(
        with_category(items, dim_products),
        ["category_name_english"],
        items_sold="seller_items_sold",
        item_revenue="item_revenue",
    )
    return get_top_n(
        categories, limit, [F.desc("item_revenue"), F.asc("category_name_english")]
    )
