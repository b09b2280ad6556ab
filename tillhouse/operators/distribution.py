"""Exact order statistics for an amount column: quantiles, ranks and cumulative shares.

Spark's ``percentile`` collects all of a group's values in one task, as does an unpartitioned
rank. These operators pre-aggregate by amount, then rank the distinct amounts in blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import ratio, to_cents
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.running import get_block_id, add_running_totals


def compute_exact_quantiles(
    df: DataFrame,
    amount_col: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with each named quantile, linearly interpolated. Ignores nulls."""
    value = F.col(amount_col)
    cumulative_counts = add_running_totals(
        df.where(value.isNotNull()).groupBy(*by, amount_col).count(),
        {"rows": F.col("count")},
        order=[value],
        block=get_block_id(to_cents(value)),
        within=by,
    )

    def get_value_at(index: Column) -> Column:
        return F.min(F.when(F.col("running_rows") > index, value))

    def compute_quantile(probability: float) -> Column:
        position = (F.col("total_rows") - 1) * probability
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower.cast("double") + F.max(position % 1) * (upper - lower).cast(
            "double"
        )

    return cumulative_counts.groupBy(*by).agg(
        *[
            compute_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ]
    )


def rank_by_amount(
    df: DataFrame, amount_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Rank rows within each group by descending amount. Ties get identical results.

    Adds ``amount_rank`` (1 plus the number of rows with a greater amount), ``total_rows``, and
    ``cumulative_share`` (the fraction of the group total from rows with at least this amount).
    """
    value = F.col(amount_col)
    ranks = add_running_totals(
        df.groupBy(*within, amount_col).agg(
            F.count("*").alias("_rows"), F.sum(value).alias("_sum")
        ),
        {"rows": F.col("_rows"), "amount": F.col("_sum")},
        order=[value.desc()],
        block=get_block_id(-to_cents(value)),
        within=within,
    ).select(
        *within,
        amount_col,
        (F.col("running_rows") - F.col("_rows") + 1).alias("amount_rank"),
        "total_rows",
        ratio("running_amount", "total_amount").alias("cumulative_share"),
    )
    return join_null_safe(df, ranks, [*within, amount_col], "inner")
