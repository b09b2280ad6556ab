"""Predefined reports. Each reads stored tables or builds only those it needs from raw data.

``settings`` are passed to ``Warehouse``: the ``store`` to use (temporary by default) and the
``as_of`` timestamp.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.plans.warehouse import Warehouse
from tillhouse.reports import (
    customers,
    dashboard,
    operations,
    rankings,
    revenue,
    risk,
    segments,
    trends,
)
from tillhouse.reports.adhoc import run_query
from tillhouse.reports.dashboard import OrderFilter

# Default report parameters.
REPORT_DATE = date(2018, 8, 15)
DASHBOARD_FILTER = OrderFilter(
    first_day=date(2016, 10, 15),
    last_day=date(2018, 8, 31),
    statuses=("DELIVERED", "SHIPPED"),
    states=("VL", "QR", "TB"),
)
DASHBOARD_SELECTIONS = {
    "closed": OrderFilter(
        date(2017, 7, 1), date(2018, 6, 30), statuses=("DELIVERED", "CANCELED")
    ),
    "regional": OrderFilter(date(2016, 10, 15), date(2018, 8, 31), states=("QR", "TB")),
}
ALL_ORDERS = OrderFilter()
DELIVERED_ORDERS = OrderFilter(statuses=("DELIVERED",))
LARGEST_DELIVERED_ORDERS_SQL = """
    SELECT order_id, order_date_key, payment_value, delivery_performance,
           customer_city, customer_state_name
    FROM fact_orders JOIN dim_customers USING (customer_key)
    WHERE order_status = 'DELIVERED'
    ORDER BY payment_value DESC, order_id
"""


def revenue_kpis(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return revenue, order, customer and basket KPIs by month and overall.

    These top-level business KPIs include orders of every status.
    """
    warehouse = Warehouse(spark, data_dir, **settings)
    return revenue.compute_order_kpis(warehouse.table("fact_orders"))


def item_seller_kpis(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return product, seller and basket KPIs by month and overall."""
    warehouse = Warehouse(spark, data_dir, **settings)
    return revenue.compute_item_kpis(warehouse.table("fact_order_items"))


def payment_method_revenue(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return revenue per payment method, by month and overall.

    Split-payment orders count in full under each method, so the sum may exceed total revenue.
    """
    warehouse = Warehouse(spark, data_dir, **settings)
    return revenue.compute_revenue_by_payment_method(warehouse.table("fact_orders"))


def delivered_revenue_by_period(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Return delivered order counts and revenue by month and by quarter.

    Unlike ``revenue_kpis``, this excludes cancelled and in-progress orders.
    """
    warehouse = Warehouse(spark, data_dir, **settings)
    orders, dim_time = warehouse.tables("fact_orders", "dim_time")
    return revenue.summarize_delivered_by_period(orders, dim_time)


def order_amounts_converted(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Return each order's amounts in cents, in USD and as formatted text."""
    warehouse = Warehouse(spark, data_dir, **settings)
    return revenue.convert_payment_amounts(warehouse.table("fact_orders"))


def revenue_period_to_date(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return MTD, QTD and YTD revenue and order counts for each day.

    Use these to track progress against the current period's target.
    """
    warehouse = Warehouse(spark, data_dir, **settings)
    return trends.compute_period_to_date(*warehouse.tables("fact_orders", "dim_time"))


def revenue_growth(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compare each month's revenue with that of 1, 3 and 12 months earlier."""
    warehouse = Warehouse(spark, data_dir, **settings)
    return trends.compute_growth(*warehouse.tables("fact_orders", "dim_time"))


def revenue_moving_averages(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Return daily revenue with trailing 7-day and 30-day moving averages.

    The averages smooth out weekly seasonality and one-off spikes.
    """
    warehouse = Warehouse(spark, data_dir, **settings)
    return trends.compute_moving_averages(*warehouse.tables("fact_orders", "dim_time"))


def revenue_selected_periods(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE, **settings
) -> DataFrame:
    """Return revenue and order counts for each period selector option."""
    warehouse = Warehouse(spark, data_dir, **settings)
    return trends.summarize_selected_periods(
        warehouse.table("fact_orders"), report_date
    )


def revenue_seasonality_anomalies(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Return each month's seasonality index, z-score and anomaly flag.

    Together they distinguish seasonal peaks from anomalies that need investigation.
    """
    warehouse = Warehouse(spark, data_dir, **settings)
    return trends.compute_seasonality(*warehouse.tables("fact_orders", "dim_time"))


def delivery_sla_by_state(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return on-time performance and actual versus promised delivery time by customer state.

    This shows where the promised dates or the carriers need to change.
    """
    warehouse = Warehouse(spark, data_dir, **settings)
    orders, dim_customers = warehouse.tables("fact_orders", "dim_customers")
    return operations.compute_delivery_sla(orders, dim_customers)


def order_status_totals(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return order counts and revenue by order status."""
    warehouse = Warehouse(spark, data_dir, **settings)
    return operations.compute_status_totals(warehouse.table("fact_orders"))


def order_status_funnel(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return order share, revenue, review and delivery time metrics by order status.

    The shares of DELIVERED and CANCELED are the fulfilment and cancellation rates.
    """
    warehouse = Warehouse(spark, data_dir, **settings)
    return operations.compute_status_funnel(warehouse.table("fact_orders"))


def order_distributions(
    spark: SparkSession,
    data_dir: str,
    chosen: OrderFilter = DELIVERED_ORDERS,
    **settings,
) -> DataFrame:
    """Break down orders (delivered by default) by payment mix, instalments and review score."""
    warehouse = Warehouse(spark, data_dir, **settings)
    return operations.compute_order_distributions(
        _get_filtered_orders(warehouse, chosen)
    )


def state_revenue_rank(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Rank all customer states by revenue and compute the revenue share of the top five.

    That share measures geographic revenue concentration.
    """
    warehouse = Warehouse(spark, data_dir, **settings)
    return rankings.rank_states(*warehouse.tables("fact_orders", "dim_customers"))


def top_states_by_revenue(
    spark: SparkSession, data_dir: str, chosen: OrderFilter = ALL_ORDERS, **settings
) -> DataFrame:
    """Return the top ten customer states by total payment value."""
    warehouse = Warehouse(spark, data_dir, **settings)
    orders, dim_customers = warehouse.tables("fact_orders", "dim_customers")
    return rankings.get_top_states(
        chosen.orders(orders), chosen.customers(dim_customers)
    )


def top_states_by_order_value(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Return the top ten states by average delivered order value, excluding low-volume states."""
    warehouse = Warehouse(spark, data_dir, **settings)
    orders, dim_customers = warehouse.tables("fact_orders", "dim_customers")
    return rankings.get_top_states_by_order_value(orders, dim_customers)


def category_revenue_rank(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Rank all product categories by item revenue."""
    warehouse = Warehouse(spark, data_dir, **settings)
    items, dim_products = warehouse.tables("fact_order_items", "dim_products")
    return rankings.rank_categories(items, dim_products)


def top_products(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the top eight products by quantity sold."""
    warehouse = Warehouse(spark, data_dir, **settings)
    return rankings.get_top_products(warehouse.table("dim_products"))


def top_sellers(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """The ten sellers with the highest revenue."""
    warehouse = Warehouse(spark, data_dir, **settings)
    return rankings.top_sellers(warehouse.table("dim_sellers"))


def month_state_category_revenue(
    spark: SparkSession, data_dir: str, year: int = REPORT_DATE.year, **settings
) -> DataFrame:
    """Return the year's top 50 (month, state, category) combinations by item revenue."""
    table_names = ("fact_order_items", "fact_orders", "dim_customers", "dim_products")
    warehouse = Warehouse(spark, data_dir, **settings)
    return rankings.get_top_sold_combinations(*warehouse.tables(*table_names), year)


def month_state_category_cross(
    spark: SparkSession, data_dir: str, year: int = REPORT_DATE.year, **settings
) -> DataFrame:
    """Return the year's top 50 combinations as if orders were cross joined with all products.

    This weights each market by the category's product count and serves as a load test.
    """
    table_names = ("fact_orders", "dim_customers", "dim_products")
    warehouse = Warehouse(spark, data_dir, **settings)
    return rankings.get_top_catalogue_combinations(
        *warehouse.tables(*table_names), year
    )


def clv_statistics(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Summarize customer lifetime value (CLV) and its drivers, by state and overall."""
    warehouse = Warehouse(spark, data_dir, **settings)
    warehouse.keep("rfm_features")
    return customers.compute_clv_statistics(warehouse.table("rfm_features"))


def clv_threshold_what_if(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the count and revenue of customers who meet each CLV threshold.

    Use this to size a loyalty programme before choosing its eligibility threshold.
    """
    warehouse = Warehouse(spark, data_dir, **settings)
    rfm, dim_customers = warehouse.tables("rfm_features", "dim_customers")
    return customers.simulate_clv_thresholds(rfm, dim_customers)


def clv_quantiles_approx(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return approximate CLV quartiles and upper percentiles.

    Uses one small sketch per task to avoid the sort that exact quantiles require.
    """
    warehouse = Warehouse(spark, data_dir, **settings)
    return customers.estimate_value_quantiles(warehouse.table("rfm_features"))


def customer_pareto_abc(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return each customer's revenue rank, cumulative share and ABC class.

    Class A accounts for the first 80% of revenue, and class B for the next 15%.
    """
    warehouse = Warehouse(spark, data_dir, **settings)
    return customers.compute_pareto(warehouse.table("dim_customers"))


def customer_cohorts(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return monthly first-purchase cohorts and their repeat purchase rates.

    Use these to compare retention between newer and older cohorts.
    """
    warehouse = Warehouse(spark, data_dir, **settings)
    return customers.summarize_cohorts(warehouse.table("dim_customers"))


def active_customers_approx(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Return approximate distinct customer counts by month, quarter, year and overall.

    Exact distinct counts are not additive across months, but sketches can be merged.
    """
    warehouse = Warehouse(spark, data_dir, **settings)
    return customers.estimate_active_customers(warehouse.table("fact_orders"))


def clv_segment_summary(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the size, CLV distribution and revenue of each value segment."""
    warehouse = Warehouse(spark, data_dir, **settings)
    scores, orders = warehouse.tables("customer_clv", "fact_orders")
    return segments.summarize_value_segments(scores, orders)


def top_clv_customers_by_state(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Return the top five customers by predicted CLV in each state."""
    warehouse = Warehouse(spark, data_dir, **settings)
    scores, dim_customers = warehouse.tables("customer_clv", "dim_customers")
    return segments.get_top_customers_by_state(scores, dim_customers)


def at_risk_customers(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the top 50 customers by predicted CLV in the At Risk segment.

    This is the contact list for retention outreach.
    """
    warehouse = Warehouse(spark, data_dir, **settings)
    return segments.get_top_at_risk_customers(warehouse.table("customer_clv"))


def behavior_segment_summary(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Return the size, average CLV and revenue of each behavioural segment."""
    warehouse = Warehouse(spark, data_dir, **settings)
    scores, orders = warehouse.tables("customer_segments", "fact_orders")
    return segments.summarize_behavior_segments(scores, orders)


def behavior_segment_examples(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Return three example customers from each behavioural segment."""
    warehouse = Warehouse(spark, data_dir, **settings)
    return segments.get_top_customers_by_segment(warehouse.table("customer_segments"))


def delivery_risk_summary(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compare predicted and actual late delivery rates by risk tier.

    The tiers are useful only if the actual late rate increases with the tier.
    """
    warehouse = Warehouse(spark, data_dir, **settings)
    return segments.summarize_risk_tiers(warehouse.table("delivery_risk"))


def delivery_risk_overview(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return summary metrics for the delivery risk model."""
    warehouse = Warehouse(spark, data_dir, **settings)
    return segments.compute_risk_overview(warehouse.table("delivery_risk"))


def delivery_risk_breakdown(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Return predicted and actual late deliveries by purchase month and state, with totals.

    This shows where risk is increasing, with prior-year counts to identify seasonal patterns.
    """
    table_names = ("delivery_risk", "fact_orders", "dim_customers", "dim_time")
    return risk.summarize_risk_by_month_and_state(
        *Warehouse(spark, data_dir, **settings).tables(*table_names)
    )


def delay_probability_histogram(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Return a 40-bin histogram of predicted delay probabilities.

    A concentration of orders near 0.5 indicates low model confidence.
    """
    warehouse = Warehouse(spark, data_dir, **settings)
    return segments.compute_probability_histogram(warehouse.table("delivery_risk"))


def seller_segment_summary(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the size, revenue and risk metrics of each seller segment."""
    warehouse = Warehouse(spark, data_dir, **settings)
    return segments.seller_segments(warehouse.table("seller_segments"))


def seller_risk_overview(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return summary metrics for the seller model."""
    warehouse = Warehouse(spark, data_dir, **settings)
    return segments.compute_seller_overview(warehouse.table("seller_segments"))


def top_risky_sellers(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the top five high-risk sellers by revenue."""
    warehouse = Warehouse(spark, data_dir, **settings)
    scores, dim_sellers = warehouse.tables("seller_segments", "dim_sellers")
    return segments.get_top_high_risk_sellers(scores, dim_sellers)


def dashboard_kpis(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return dashboard KPIs for every combination of state and status.

    Distinct customer counts are not additive, so all combinations are precomputed in one pass.
    """
    warehouse = Warehouse(spark, data_dir, **settings)
    orders, dim_customers = warehouse.tables("fact_orders", "dim_customers")
    return dashboard.compute_kpi_cube(orders, dim_customers)


def _get_filtered_orders(
    warehouse: Warehouse, chosen: OrderFilter, *attributes: str
) -> DataFrame:
    return chosen.select(*warehouse.tables("fact_orders", "dim_customers"), *attributes)


def dashboard_cards(
    spark: SparkSession,
    data_dir: str,
    chosen: OrderFilter = DASHBOARD_FILTER,
    **settings,
) -> DataFrame:
    """Return order, revenue, unique customer and review score KPIs for the filtered orders."""
    warehouse = Warehouse(spark, data_dir, **settings)
    return dashboard.compute_kpi_cards(
        _get_filtered_orders(warehouse, chosen, "customer_unique_id")
    )


def dashboard_monthly_trend(
    spark: SparkSession,
    data_dir: str,
    chosen: OrderFilter = DASHBOARD_FILTER,
    **settings,
) -> DataFrame:
    """Return the dashboard card KPIs by month, with missing months filled in."""
    warehouse = Warehouse(spark, data_dir, **settings)
    return dashboard.compute_monthly_trend(
        _get_filtered_orders(warehouse, chosen, "customer_unique_id")
    )


def dashboard_billed_trend(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_DATE.year,
    chosen: OrderFilter = ALL_ORDERS,
    **settings,
) -> DataFrame:
    """Return the monthly billed value for ``year``, which overrides the filter's date range."""
    warehouse = Warehouse(spark, data_dir, **settings)
    return dashboard.compute_billed_trend(
        _get_filtered_orders(warehouse, chosen.in_year(year))
    )


def dashboard_page(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, OrderFilter] = DASHBOARD_SELECTIONS,
    year: int = REPORT_DATE.year,
    **settings,
) -> DataFrame:
    """Return the year's trend, the state ranking and four distributions for each named selection.

    All panels of a selection come from the same scan, so they are always consistent.
    """
    warehouse = Warehouse(spark, data_dir, **settings)
    order_panel_columns = [
        name for name in dashboard.PANELS if name != "customer_state"
    ]
    base_columns = ["order_date_key", "customer_key", "payment_value", "total_value"]
    warehouse.keep("fact_orders", [*base_columns, *order_panel_columns])
    orders, dim_customers = warehouse.tables("fact_orders", "dim_customers")
    return union_all(
        dashboard.compute_page_panels(orders, dim_customers, order_filter, year).select(
            F.lit(name).alias("selection"), "*"
        )
        for name, order_filter in selections.items()
    )


def dashboard_top_categories(
    spark: SparkSession,
    data_dir: str,
    chosen: OrderFilter = DASHBOARD_FILTER,
    **settings,
) -> DataFrame:
    """Return the ten best-selling categories for the filtered orders."""
    warehouse = Warehouse(spark, data_dir, **settings)
    items, dim_products = warehouse.tables("fact_order_items", "dim_products")
    return dashboard.get_top_categories(
        _get_filtered_orders(warehouse, chosen), items, dim_products
    )


def adhoc_gold_query(
    spark: SparkSession,
    data_dir: str,
    sql: str = LARGEST_DELIVERED_ORDERS_SQL,
    **settings,
) -> DataFrame:
    """Run a read-only query on the Gold layer, capped at 1000 rows unless it sets a limit."""
    warehouse = Warehouse(spark, data_dir, **settings)
    return run_query(warehouse, sql)
