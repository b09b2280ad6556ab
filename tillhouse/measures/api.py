"""Public API for evaluating measures in a context or using them in a custom aggregation."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import MONEY
from tillhouse.measures.catalog import MEASURES
from tillhouse.measures.comparisons import growth
from tillhouse.measures.context import Context
from tillhouse.measures.kinds import Measure, as_sql, compute_measures, tables_of
from tillhouse.measures.periods import Period
from tillhouse.measures.star import DATED_TABLES, is_related_attribute
from tillhouse.plans.warehouse import Warehouse


def _get_measure(name: str) -> Measure:
    if name not in MEASURES:
        raise ValueError(
            f"Unknown measure {name}. See tillhouse.measures.catalog for the names."
        )
    return MEASURES[name]


def _cast_amounts_to_money(rows: DataFrame) -> DataFrame:
    """Cast decimal columns back to ``MONEY``, since Spark widens the precision when summing."""
    decimal_columns = [
        name for name, data_type in rows.dtypes if data_type.startswith("decimal")
    ]
    return rows.withColumns({name: F.col(name).cast(MONEY) for name in decimal_columns})


def evaluate(
    warehouse: Warehouse,
    measure_names: Iterable[str],
    by: Iterable[str] = (),
    where: Mapping[str, object] | None = None,
    period: Period | None = None,
    growth_over: Period | None = None,
    **report_params: object,
) -> DataFrame:
    """Return one row per group of the ``by`` attributes, with a column for each named measure.

    ``where`` maps attributes to a value, a list of values or a ``Between``. ``period`` evaluates
    every measure over that period, and ``growth_over`` converts each to its relative change from
    an earlier period. ``report_params`` accepts ``clv_threshold`` and ``selected_period``.

    A filter, grouping or period unrelated to a measure's table, such as product category for
    order-level revenue, has no effect on that measure. If it is unrelated to all of the measures,
    ``ValueError`` is raised. As with ``groupBy``, a group appears only if it has rows, either in
    its own period or in one that a measure references.
    """
    context = Context(
        warehouse, tuple(by), periods=(period,) if period else (), **report_params
    )
    measures = {name: _get_measure(name) for name in measure_names}
    tables = set().union(*map(tables_of, measures.values()))
    if (period or growth_over) and tables.isdisjoint(DATED_TABLES):
        raise ValueError("None of these measures changes with time.")
    for attribute, condition in (where or {}).items():
        if not any(is_related_attribute(table, attribute) for table in tables):
            raise ValueError(f"None of these measures can be filtered by {attribute}.")
        context = context.where(attribute, condition)
    if growth_over:
        measures = {
            name: growth(measure, growth_over) for name, measure in measures.items()
        }
    result_df = compute_measures(context, **measures)
    if unused := [
        attribute for attribute in context.by if attribute not in result_df.columns
    ]:
        raise ValueError(
            f"None of these measures can be grouped by {', '.join(unused)}."
        )
    return _cast_amounts_to_money(result_df)


def summarize(
    rows: DataFrame, by: Iterable[Column | str], **columns: Column | str
) -> DataFrame:
    """Group ``rows`` and compute each output column from a measure name or aggregate expression."""
    aggregates = [
        (
            F.expr(as_sql(_get_measure(value))) if isinstance(value, str) else value
        ).alias(name)
        for name, value in columns.items()
    ]
    return _cast_amounts_to_money(rows.groupBy(*by).agg(*aggregates))
