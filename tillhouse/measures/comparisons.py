"""Measures that use data outside the current group: period comparisons, ranks, top N and shares."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.measures.context import Context, OneOf
from tillhouse.measures.kinds import (
    Aggregate,
    DataFrameMeasure,
    ContextOverride,
    Measure,
    compute_measures,
    count,
    divide,
    formula,
)
from tillhouse.measures.periods import NAMED_PERIODS, Period, Trailing
from tillhouse.measures.star import get_table_attributes, get_source_table
from tillhouse.operators.distribution import compute_exact_quantiles, rank_by_amount

CUSTOMER_ATTRIBUTES = get_table_attributes("dim_customers")
_MONTH_ATTRIBUTES = ("month_start_date", "month_number", "month_name")
_CUSTOMER_COUNT = count("dim_customers")


def during(measure: Measure, period: Period) -> Measure:
    """Evaluate the measure over ``period``, such as year to date, instead of the group's dates."""
    return ContextOverride(measure, lambda context: context.during(period))


def growth(measure: Measure, period: Period) -> Measure:
    """Compute the relative change from an earlier period, or 0 if there is no prior value."""
    baseline = during(measure, period)
    return divide(formula("{0} - {1}", measure, baseline), baseline)


def in_selected_period(measure: Measure) -> Measure:
    """Evaluate the measure over the period chosen in the report's period selector."""

    def apply_selected_period(context: Context) -> Context:
        if context.selected_period == "All Time":
            return context
        if context.selected_period == "Last 30 Days":
            return context.during(Trailing(30, ending=context.warehouse.as_of.date()))
        return context.during(NAMED_PERIODS[context.selected_period])

    return ContextOverride(measure, apply_selected_period)


def with_filter(measure: Measure, attribute: str, condition: object) -> Measure:
    """Evaluate the measure with an additional filter."""
    return ContextOverride(measure, lambda context: context.where(attribute, condition))


def ignore_attributes(measure: Measure, *attributes: str) -> Measure:
    """Evaluate the measure without any grouping or filters on the given attributes."""
    return ContextOverride(measure, lambda context: context.ignoring(*attributes))


def _aggregate_in_context(context: Context, df: DataFrame, sql: str) -> DataFrame:
    return df.groupBy(*context.keys_in(df)).agg(F.expr(sql).alias("value"))


def aggregate_over_members(
    agg_template: str, measure: Aggregate, column: str
) -> Measure:
    """Compute the measure per value of a column in its table, then aggregate, e.g. with ``avg``."""

    def compute(context: Context) -> DataFrame:
        members_df = context.aggregate(
            measure.table, {"own": measure.sql}, measure.additive, [column]
        )
        return _aggregate_in_context(context, members_df, agg_template.format("own"))

    return DataFrameMeasure(measure.table, compute)


def aggregate_over_months(agg_template: str, measure: Aggregate) -> Measure:
    """Aggregate the measure across months with data, ignoring any month grouping or filter."""

    def compute(context: Context) -> DataFrame:
        month = (
            "month_start_date" if "month_start_date" in context.by else "month_number"
        )
        parent_context = context.ignoring(*_MONTH_ATTRIBUTES)
        monthly_df = compute_measures(
            parent_context.split_by(month), own=measure
        ).dropna(subset=month)
        return _aggregate_in_context(
            parent_context, monthly_df, agg_template.format("own")
        )

    return DataFrameMeasure(measure.table, compute)


def median(table: str, column: str) -> Measure:
    """Compute the exact median of a column without collecting a group's values in one task."""

    def compute(context: Context) -> DataFrame:
        return compute_exact_quantiles(
            context.rows(table), column, {"value": 0.5}, context.keys(table)
        )

    return DataFrameMeasure(table, compute)


def _require_single_value(context: Context, attribute: str) -> None:
    has_single_value_filter = any(
        name == attribute
        and isinstance(condition, OneOf)
        and len(set(condition.values)) == 1
        for name, condition in context.filters
    )
    if attribute not in context.by and not has_single_value_filter:
        raise ValueError(
            f"This measure needs a grouping by {attribute}, or a filter on one value."
        )


def _select_visible_members(context: Context, members_df: DataFrame) -> DataFrame:
    """Apply the context's filters, then select its grouping keys and ``value``."""
    return context.apply_filters(members_df).select(
        *context.keys_in(members_df), "value"
    )


def rank_among(attribute: str, measure: Aggregate) -> Measure:
    """Dense-rank each group among all values of a low-cardinality attribute, such as state."""

    def compute(context: Context) -> DataFrame:
        _require_single_value(context, attribute)
        parent_context = context.ignoring(attribute)
        members_df = compute_measures(
            parent_context.split_by(attribute),
            value=measure,
            listed=count(get_source_table(attribute)),
        )
        window = Window.partitionBy(*parent_context.keys_in(members_df)).orderBy(
            F.desc("value")
        )
        return _select_visible_members(
            context, members_df.withColumn("value", F.dense_rank().over(window))
        )

    return DataFrameMeasure(measure.table, compute)


def sum_top_n(n: int, attribute: str, rank_by: Measure, measure: Aggregate) -> Measure:
    """Sum an additive measure over a low-cardinality attribute's top N values, including ties."""

    def compute(context: Context) -> DataFrame:
        parent_context = context.ignoring(attribute)
        members_df = compute_measures(
            parent_context.split_by(attribute), merit=rank_by, own=measure
        )
        window = Window.partitionBy(*parent_context.keys_in(members_df)).orderBy(
            F.desc("merit")
        )
        ranked_df = members_df.withColumn("place", F.rank().over(window))
        return _aggregate_in_context(
            parent_context, ranked_df.where(F.col("place") <= n), "sum(own)"
        )

    return DataFrameMeasure(measure.table, compute)


def _rank_customers(context: Context, measure: Measure) -> DataFrame:
    """Rank customers by the measure within each group. Customer cardinality can be high."""
    customers_df = compute_measures(
        context.split_by("customer_id"),
        amount=measure,
        is_customer=_CUSTOMER_COUNT,
        all_customers=ignore_attributes(_CUSTOMER_COUNT, *CUSTOMER_ATTRIBUTES),
    ).where("is_customer = 1")
    return rank_by_amount(customers_df, "amount", context.keys_in(customers_df))


def cumulative_customer_share(measure: Aggregate, among_selected: bool) -> Measure:
    """Compute the share of the total from customers ranked at or above the current customer."""

    def compute(context: Context) -> DataFrame:
        _require_single_value(context, "customer_id")
        get_parent_context = context.ungrouped if among_selected else context.ignoring
        ranked_df = _rank_customers(get_parent_context(*CUSTOMER_ATTRIBUTES), measure)
        return _select_visible_members(
            context, ranked_df.withColumnRenamed("cumulative_share", "value")
        )

    return DataFrameMeasure(measure.table, compute)


def sum_top_customers(fraction: float, measure: Aggregate) -> Measure:
    """Sum the measure over the top ``fraction`` of all customers, including ties at the cutoff."""

    def compute(context: Context) -> DataFrame:
        parent_context = context.ignoring(*CUSTOMER_ATTRIBUTES)
        is_top = F.col("amount_rank") <= F.round(F.col("all_customers") * fraction)
        return _aggregate_in_context(
            parent_context,
            _rank_customers(parent_context, measure).where(is_top),
            "sum(amount)",
        )

    return DataFrameMeasure(measure.table, compute)
