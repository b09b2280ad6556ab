"""Reports on model outputs: customer segments, delivery risk and seller segments."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import mean, money_sum, ratio
from tillhouse.measures.api import summarize
from tillhouse.operators.distribution import compute_exact_quantiles
from tillhouse.operators.ranking import get_top_n_per_group, get_top_n

HIGH_RISK_THRESHOLD = 0.5


def _is_high_risk() -> Column:
    """Check whether the score exceeds the threshold at report precision (four decimals)."""
    return F.round("risk_score", 4) > HIGH_RISK_THRESHOLD


def _clv_sort_order() -> list[Column]:
    return [F.desc("predicted_clv"), F.asc("customer_key")]


def _aggregate_revenue_by_customer(fact_orders: DataFrame) -> DataFrame:
    return summarize(fact_orders, ["customer_key"], revenue="total_revenue")


def summarize_value_segments(
    customer_clv: DataFrame, fact_orders: DataFrame
) -> DataFrame:
    """Summarize each value segment's size, CLV distribution and share of total revenue."""
    clv = F.col("predicted_clv")
    global_window = Window.partitionBy()
    quartiles = compute_exact_quantiles(
        customer_clv,
        "predicted_clv",
        {
            "min_clv": 0.0,
            "q1_clv": 0.25,
            "median_clv": 0.5,
            "q3_clv": 0.75,
            "max_clv": 1.0,
        },
        ["segment_label"],
    )
    # Customers without a segment form a null group that only contributes to total revenue.
    metrics = summarize(
        _aggregate_revenue_by_customer(fact_orders).join(
            customer_clv, "customer_key", "full"
        ),
        ["segment_label"],
        customers=F.count(clv),
        customer_pct=ratio(100 * F.count(clv), F.sum(F.count(clv)).over(global_window)),
        avg_clv="average_clv",
        stddev_clv=F.stddev_samp(clv),
        avg_monetary="average_m_score",
        avg_recency="average_r_score",
        revenue=money_sum("revenue"),
        revenue_share=ratio(
            F.sum("revenue"), F.sum(F.sum("revenue")).over(global_window)
        ),
    )
    insert_index = metrics.columns.index("stddev_clv") + 1
    return metrics.join(quartiles, "segment_label").select(
        *metrics.columns[:insert_index],
        *quartiles.columns[1:],
        *metrics.columns[insert_index:]
    )


def get_top_customers_by_state(
    customer_clv: DataFrame, dim_customers: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top customers by predicted CLV in each state, excluding null states."""
    detail_columns = ["customer_unique_id", "customer_city", "total_spent"]
    customer_details = dim_customers.select(
        "customer_key", "customer_state", *detail_columns
    )
    customers = customer_clv.join(
        customer_details.dropna(subset="customer_state"), "customer_key"
    )
    top_customers = get_top_n_per_group(
        customers, ["customer_state"], count, _clv_sort_order(), "state_rank"
    )
    return top_customers.select(
        "customer_state",
        "state_rank",
        "customer_key",
        *detail_columns,
        "predicted_clv",
        "segment_label"
    )


def get_top_at_risk_customers(customer_clv: DataFrame, count: int = 50) -> DataFrame:
    """Return the top At Risk customers by predicted CLV, to prioritize retention outreach."""
    at_risk = customer_clv.where("segment_label = 'At Risk'").select(
        "customer_key", "recency", "frequency", "monetary", "predicted_clv"
    )
    return get_top_n(at_risk, count, _clv_sort_order())


def summarize_behavior_segments(
    customer_segments: DataFrame, fact_orders: DataFrame
) -> DataFrame:
    """Summarize each behavioural segment's size, CLV, freight ratio, instalments and revenue."""
    size_rank_window = Window.orderBy(F.desc("customers"), "segment_label")
    return summarize(
        customer_segments.join(
            _aggregate_revenue_by_customer(fact_orders), "customer_key", "left"
        ),
        ["segment_label"],
        customers="behavioral_customers_scored",
        avg_clv=mean("predicted_clv"),
        avg_freight_ratio="avg_freight_ratio",
        avg_installments="avg_installments_used",
        revenue=money_sum("revenue"),
    ).withColumn("is_largest", F.row_number().over(size_rank_window) == 1)


def get_top_customers_by_segment(
    customer_segments: DataFrame, count: int = 3
) -> DataFrame:
    """Return the top customers by predicted CLV as examples of each behavioural segment."""
    customers = customer_segments.drop("cluster_id", "model_version", "scored_at")
    return get_top_n_per_group(
        customers, ["segment_label"], count, _clv_sort_order(), "example_rank"
    )


def summarize_risk_tiers(delivery_risk: DataFrame) -> DataFrame:
    """Compare predicted and actual late delivery rates by risk tier."""
    return summarize(
        delivery_risk,
        ["risk_tier"],
        total_orders="orders_scored_for_risk",
        actual_late_orders="actual_late_in_scored_set",
        late_pct=100 * F.avg("is_late_actual"),
        avg_probability_pct=mean(100 * F.col("delay_probability")),
    )


def compute_risk_overview(delivery_risk: DataFrame) -> DataFrame:
    """Return one row with scored and high-risk order counts and actual and predicted late rates."""
    return summarize(
        delivery_risk,
        [],
        orders_scored="orders_scored_for_risk",
        high_risk_orders="high_risk_orders",
        late_pct=100 * F.avg("is_late_actual"),
        avg_delay_probability="avg_delay_probability",
    )


def compute_probability_histogram(
    delivery_risk: DataFrame, bins: int = 40
) -> DataFrame:
    """Count orders in equal-width bins of delay probability.

    Empty bins are included, and a probability of 1 falls in the last bin.
    """
    bin_number = F.least(F.floor(F.col("delay_probability") * bins), F.lit(bins - 1))
    counts = delivery_risk.groupBy(bin_number.cast("int").alias("bin_number")).count()
    all_bins = delivery_risk.sparkSession.range(0, bins, 1, 1).selectExpr(
        "int(id) AS bin_number"
    )
    bin_width = Decimal(1) / bins
    return all_bins.join(counts, "bin_number", "left").select(
        "bin_number",
        (F.col("bin_number") * bin_width).cast("decimal(4,3)").alias("lower_bound"),
        ((F.col("bin_number") + 1) * bin_width)
        .cast("decimal(4,3)")
        .alias("upper_bound"),
        F.zeroifnull("count").alias("order_count"),
    )


def seller_segments(sellers: DataFrame) -> DataFrame:
    """Summarize each seller segment's size, revenue, risk, delivery delay and cancellation rate."""
    return summarize(
        sellers,
        ["segment_label"],
        sellers="sellers_scored",
        high_risk_sellers=F.count_if(_is_high_risk()),
        total_revenue=money_sum("total_revenue"),
        avg_revenue=mean("total_revenue"),
        avg_risk_score="avg_seller_risk_score",
        avg_delivery_delay="avg_seller_delay_days",
        avg_cancellation_rate="avg_seller_cancel_rate",
    )


def compute_seller_overview(sellers: DataFrame) -> DataFrame:
    """Return a one-row summary of the scored sellers.

    Includes total, established and high-risk seller counts, average risk score and total revenue.
    """
    return summarize(
        sellers,
        [],
        sellers_scored="sellers_scored",
        established_sellers=F.count_if(
            F.col("segment_label") == "Established High-Revenue Seller"
        ),
        high_risk_sellers=F.count_if(_is_high_risk()),
        avg_risk_score="avg_seller_risk_score",
        total_revenue=money_sum("total_revenue"),
    )


def get_top_high_risk_sellers(
    sellers: DataFrame, dim_sellers: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top sellers by revenue among those with a high-risk segment or score."""
    high_risk = sellers.where(
        F.col("segment_label").contains("High-Risk") | _is_high_risk()
    )
    enriched_sellers = dim_sellers.select(
        "seller_id", "seller_city", "seller_state"
    ).join(
        high_risk.select("seller_id", "segment_label", "risk_score", "total_revenue"),
        "seller_id",
    )
    return get_top_n(
        enriched_sellers, count, [F.desc("total_revenue"), F.asc("seller_id")]
    )
