"""The four measure types, and the logic to compute any combination of them in a context."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.measures.context import Context
from tillhouse.measures.star import DATED_TABLES
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import join_null_safe


@dataclass(frozen=True)
class Aggregate:
    """A SQL aggregate over one table, with a default value for groups that have no rows."""

    table: str
    sql: str
    additive: bool = False
    if_empty: str = "NULL"
    counts_distinct: str | None = None


@dataclass(frozen=True)
class Formula:
    """A SQL expression whose placeholders (``{0}``, ``{1}``, ...) refer to other measures."""

    sql: str
    inputs: tuple["Measure", ...]


@dataclass(frozen=True)
class ContextOverride:
    """A measure evaluated in a modified context, such as the prior year or with an extra filter."""

    measure: "Measure"
    change: Callable[[Context], Context]


@dataclass(frozen=True)
class DataFrameMeasure:
    """A multi-step measure on a table. ``frame`` returns the group keys and a ``value`` column."""

    table: str
    frame: Callable[[Context], DataFrame]


Measure = Aggregate | Formula | ContextOverride | DataFrameMeasure


def total(table: str, column: str, where: str | None = None) -> Aggregate:
    """Build a measure that sums a column, optionally filtered by the SQL predicate ``where``."""
    sql = f"sum(if({where}, {column}, 0))" if where else f"sum({column})"
    return Aggregate(table, sql, additive=True, if_empty="0")


def count(table: str, where: str | None = None) -> Aggregate:
    """Build a measure that counts rows, optionally filtered by the SQL predicate ``where``."""
    sql = f"count_if({where})" if where else "count(*)"
    return Aggregate(table, sql, additive=True, if_empty="0")


def distinct_count(table: str, column: str) -> Aggregate:
    return Aggregate(
        table, f"count(DISTINCT {column})", if_empty="0", counts_distinct=column
    )


def formula(sql: str, *inputs: Measure) -> Measure:
    return Formula(sql, inputs)


def divide(dividend: Measure, divisor: Measure, default: str = "0") -> Measure:
    """Divide two measures without rounding, using the SQL value ``default`` when undefined."""
    quotient = "try_divide(double({0}), double({1}))"
    return formula(f"coalesce({quotient}, {default})", dividend, divisor)


def average(table: str, column: str) -> Measure:
    """Build the mean of a column's non-null values from additive aggregates."""
    return divide(
        total(table, column), count(table, f"{column} IS NOT NULL"), default="NULL"
    )


def as_sql(measure: Measure) -> str:
    """Render the measure as one aggregate expression for a ``groupBy`` on its source table."""
    match measure:
        case Aggregate(sql=sql, if_empty=if_empty):
            return f"coalesce({sql}, {if_empty})"
        case Formula(sql, inputs):
            return f"({sql.format(*map(as_sql, inputs))})"
    raise ValueError(
        "This measure takes more than one aggregation; use evaluate for it."
    )


def tables_of(measure: Measure) -> set[str]:
    """Return the names of the measure's source tables."""
    match measure:
        case Formula(inputs=inputs):
            return set().union(*map(tables_of, inputs))
        case ContextOverride(inner):
            return tables_of(inner)
    return {measure.table}


def compute_measures(context: Context, **measures: Measure) -> DataFrame:
    """Compute the measures per group in the context. Measures on the same rows share one scan."""
    aliases: dict[tuple[Measure, Context], str] = {}

    def build_expression(measure: Measure, measure_ctx: Context) -> str:
        match measure:
            case Formula(sql, inputs):
                return f"({sql.format(*[build_expression(operand, measure_ctx) for operand in inputs])})"
            case ContextOverride(inner, override):
                return build_expression(inner, override(measure_ctx))
        alias = aliases.setdefault((measure, measure_ctx), f"_value{len(aliases)}")
        if isinstance(measure, Aggregate):
            return f"coalesce({alias}, {measure.if_empty})"
        return alias

    output_exprs = [
        f"{build_expression(measure, context)} AS {name}"
        for name, measure in measures.items()
    ]
    dfs, scans = [], defaultdict(dict)
    for (measure, measure_ctx), alias in aliases.items():
        if isinstance(measure, DataFrameMeasure):
            dfs.append(measure.frame(measure_ctx).withColumnRenamed("value", alias))
        elif (
            measure.counts_distinct
            and measure_ctx.counts_days_often
            and measure.table in DATED_TABLES
        ):
            distinct_col = measure.counts_distinct
            dfs.append(
                measure_ctx.count_distinct_in_ranges(measure.table, distinct_col, alias)
            )
        else:
            scans[measure_ctx, measure.table, measure.additive][alias] = measure.sql
    for (measure_ctx, table, additive), agg_exprs in scans.items():
        dfs.append(measure_ctx.aggregate(table, agg_exprs, additive))
    for table in dict.fromkeys(measure.table for measure, _ in aliases):
        # A measure computed at a coarser grain lacks group keys, so get the groups from its table.
        if not any(set(context.keys(table)) <= set(df.columns) for df in dfs):
            dfs.append(
                context.aggregate(table, {f"_rows_{table}": "count(*)"}, additive=True)
            )
    result_df = context.apply_filters(_join_on_group_keys(context, dfs))
    return result_df.selectExpr(*context.keys_in(result_df), *output_exprs)


def _join_on_group_keys(context: Context, dfs: Sequence[DataFrame]) -> DataFrame:
    """Join DataFrames on their group keys, repeating coarser-grained values across finer groups."""
    group_keys = [key for key in context.by if any(key in df.columns for df in dfs)]
    finest_grain_dfs = [df for df in dfs if context.keys_in(df) == group_keys]
    if not finest_grain_dfs:
        raise ValueError(
            f"None of these measures can be grouped by all of {', '.join(group_keys)}."
        )
    result_df = union_all(finest_grain_dfs)
    if len(finest_grain_dfs) > 1:
        value_cols = [name for name in result_df.columns if name not in group_keys]
        result_df = result_df.groupBy(*group_keys).agg(
            *[F.max(name).alias(name) for name in value_cols]
        )
    for df in dfs:
        join_keys = context.keys_in(df)
        if join_keys == group_keys:
            continue
        if join_keys:
            result_df = join_null_safe(result_df, df, join_keys, "left")
        else:
            scalar_subquery = df.select(F.struct(*df.columns)).scalar()
            result_df = result_df.withColumn("_overall", scalar_subquery).select(
                *result_df.columns, "_overall.*"
            )
    return result_df
