"""Reports on customer lifetime value (CLV), revenue concentration and retention."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label, quarter_name
from tillhouse.functions.numbers import money_or_zero, ratio
from tillhouse.functions.sketches import distinct_sketch
from tillhouse.measures.api import summarize
from tillhouse.measures.catalog import ABC_CLASS_SQL
from tillhouse.operators.distribution import compute_exact_quantiles, rank_by_amount
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.periods import ensure_overall_row, explode_periods

# Approximate quantiles have a relative rank error of at most 1/10,000.
QUANTILE_ACCURACY = 10_000


def with_revenue(customers: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Add ``revenue``, each customer's total spend across orders of any status."""
    spend = dim_customers.select("customer_key", F.col("total_spent").alias("revenue"))
    return customers.join(spend, "customer_key")


def compute_clv_statistics(rfm: DataFrame) -> DataFrame:
    """Compute CLV statistics and drivers per state, plus an overall row flagged ``is_total``."""
    group_keys = ["is_total", "customer_state"]
    customers = rfm.withColumn("is_total", F.explode(F.lit([False, True]))).withColumn(
        "customer_state", F.when(~F.col("is_total"), F.col("customer_state"))
    )
    metrics = summarize(
        customers,
        group_keys,
        customers=F.count("*"),
        total_clv="total_predicted_clv",
        avg_clv="average_clv",
        stddev_clv="clv_standard_deviation",
        clv_variation="clv_coefficient_of_variation",
        avg_recency="average_r_score",
        avg_frequency="average_f_score",
        avg_monetary="average_m_score",
        avg_regularity="average_purchase_regularity",
        avg_lifespan_days="average_lifespan_days",
    )
    medians = compute_exact_quantiles(
        customers, "predicted_clv", {"median_clv": 0.5}, group_keys
    )
    median_index = metrics.columns.index("avg_clv") + 1
    return join_null_safe(metrics, medians, group_keys, "inner").select(
        *metrics.columns[:median_index], "median_clv", *metrics.columns[median_index:]
    )


def simulate_clv_thresholds(
    rfm: DataFrame, dim_customers: DataFrame, step: int = 50, max_threshold: int = 5000
) -> DataFrame:
    """Compute the count and revenue of customers at or above each CLV threshold, starting at 0.

    Each customer is bucketed at the highest threshold they meet, then the buckets are cumulatively
    summed in descending order. Negative CLVs get an extra bucket that only counts in the total.
    """
    clv_bucket = F.least(
        F.floor(F.col("predicted_clv") / step) * step, F.lit(max_threshold)
    )
    bucket_totals = (
        with_revenue(rfm, dim_customers)
        .groupBy(F.greatest(clv_bucket, F.lit(-1)).cast("int").alias("threshold"))
        .agg(F.count("*").alias("customers"), F.sum("revenue").alias("revenue"))
    )
    thresholds = rfm.sparkSession.range(0, max_threshold + 1, step, 1).selectExpr(
        "int(id) AS threshold"
    )
    descending_window = Window.orderBy(F.desc("threshold"))
    customers_above = F.zeroifnull(F.sum("customers").over(descending_window))
    return (
        thresholds.join(bucket_totals, "threshold", "full")
        .select(
            "threshold",
            customers_above.alias("customers_above"),
            ratio(customers_above, F.sum("customers").over(Window.partitionBy())).alias(
                "customer_share"
            ),
            money_or_zero(F.sum("revenue").over(descending_window)).alias(
                "revenue_above"
            ),
        )
        .where("threshold >= 0")
    )


def compute_pareto(dim_customers: DataFrame) -> DataFrame:
    """Compute each customer's revenue rank, cumulative share, ABC class and top 20% flag."""
    customers = dim_customers.select(
        "customer_id", F.col("total_spent").alias("revenue")
    )
    return rank_by_amount(customers, "revenue").select(
        "customer_id",
        "revenue",
        F.col("amount_rank").alias("revenue_rank"),
        "cumulative_share",
        F.expr(ABC_CLASS_SQL.format("cumulative_share")).alias("abc_class"),
        (F.col("amount_rank") <= F.round(F.col("total_rows") / 5)).alias(
            "in_top_20_pct"
        ),
    )


def summarize_cohorts(dim_customers: DataFrame) -> DataFrame:
    """Compute cohort size and repeat purchase metrics by month of first order."""
    cohort = F.coalesce(month_label("first_order_date"), F.lit("NONE"))
    return summarize(
        dim_customers,
        [cohort.alias("cohort_month")],
        cohort_size="cohort_size",
        repeat_customers=F.count_if(F.col("total_orders") > 1),
        repeat_purchase_rate="repeat_purchase_rate",
    )


def estimate_active_customers(fact_orders: DataFrame) -> DataFrame:
    """Estimate distinct customers by month, quarter, year and overall from monthly HLL sketches."""
    monthly_sketches = fact_orders.groupBy(
        F.trunc("order_date_key", "month").alias("month")
    ).agg(F.count("*").alias("orders"), distinct_sketch("customer_key").alias("buyers"))
    year = F.substring(month_label("month"), 1, 4)
    quarter = F.concat(year, F.lit("-"), quarter_name("month"))
    return ensure_overall_row(
        explode_periods(monthly_sketches, month_label("month"), quarter, year)
        .groupBy("period")
        .agg(
            F.sum("orders").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers"),
        )
    )


def estimate_value_quantiles(
    rfm: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate CLV percentiles from one mergeable sketch. Each result is an observed value."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        rfm.agg(
            F.lit(list(percentiles)).alias("pct"),
            F.count("*").alias("customers"),
            F.percentile_approx(
                "predicted_clv", probabilities, QUANTILE_ACCURACY
            ).alias("approx_clv"),
        )
        .select("customers", F.inline(F.arrays_zip("pct", "approx_clv")))
        .select("pct", "customers", "approx_clv")
    )
