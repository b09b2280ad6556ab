"""Evaluation context for measures: grouping, filters and periods."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.measures.periods import Period, ToDate, Trailing
from tillhouse.measures.star import (
    ATTRIBUTES,
    CALENDAR,
    DATED_TABLES,
    FACT_DATE,
    KEY_SOURCE_TABLES,
    JOIN_KEYS,
    get_source_table,
    is_related_attribute,
)
from tillhouse.operators.joins import join_lookup
from tillhouse.plans.warehouse import Warehouse


@dataclass(frozen=True)
class Between:
    """An inclusive range filter. Either bound may be omitted; nulls never match."""

    low: object = None
    high: object = None

    def admits(self, column: Column) -> Column:
        low, high = (
            column if bound is None else bound for bound in (self.low, self.high)
        )
        return column.between(low, high)


@dataclass(frozen=True)
class OneOf:
    """A filter on a list of values, which may include None."""

    values: tuple

    def admits(self, column: Column) -> Column:
        return column.isin(*self.values) | (
            column.isNull() & F.lit(None in self.values)
        )


@dataclass(frozen=True)
class Context:
    """The grouping, filters and periods used to evaluate a measure.

    ``clv_threshold`` and ``selected_period`` hold the report's what-if slider and selector values.
    """

    warehouse: Warehouse
    by: tuple[str, ...] = ()
    filters: tuple[tuple[str, Between | OneOf], ...] = ()
    periods: tuple[Period, ...] = ()
    clv_threshold: float = 500
    selected_period: str = "All Time"

    def where(self, attribute: str, condition: object) -> "Context":
        """Return a copy with an added filter: a ``Between``, a list of values or a single value."""
        if not isinstance(condition, Between):
            condition = OneOf(
                tuple(condition)
                if isinstance(condition, list | tuple | set)
                else (condition,)
            )
        return replace(self, filters=(*self.filters, (attribute, condition)))

    def during(self, period: Period) -> "Context":
        return replace(self, periods=(*self.periods, period))

    def split_by(self, attribute: str) -> "Context":
        return self if attribute in self.by else replace(self, by=(*self.by, attribute))

    def ungrouped(self, *attributes: str) -> "Context":
        return replace(
            self, by=tuple(name for name in self.by if name not in attributes)
        )

    def ignoring(self, *attributes: str) -> "Context":
        """Return a copy without any grouping or filters on the given attributes."""
        filters = tuple(entry for entry in self.filters if entry[0] not in attributes)
        return replace(self.ungrouped(*attributes), filters=filters)

    def keys(self, table: str) -> list[str]:
        """Return the grouping attributes that apply to a table."""
        return [
            attribute for attribute in self.by if is_related_attribute(table, attribute)
        ]

    def keys_in(self, df: DataFrame) -> list[str]:
        return [attribute for attribute in self.by if attribute in df.columns]

    def apply_filters(self, df: DataFrame) -> DataFrame:
        """Apply the filters whose attributes are columns of ``df``."""
        for attribute, condition in self.filters:
            if attribute in df.columns:
                df = df.where(condition.admits(F.col(attribute)))
        return df

    def rows(self, table: str) -> DataFrame:
        """Load a table, join the required non-calendar attributes and apply their filters."""
        df = self._with_keys(table)
        for lookup_table, join_key in JOIN_KEYS.get(table, {}).items():
            missing = [
                name for name in self._in_use(lookup_table) if name not in df.columns
            ]
            if missing and lookup_table != table:
                lookup_df = self.warehouse.table(lookup_table).select(
                    join_key, *map(_resolve_attribute, missing)
                )
                df = join_lookup(df, lookup_df, join_key, "left")
        derived_attributes = [
            name for name in self._in_use(table) if name not in df.columns
        ]
        return self.apply_filters(
            df.select("*", *map(_resolve_attribute, derived_attributes))
        )

    def aggregate(
        self,
        table: str,
        exprs: Mapping[str, str],
        additive: bool,
        extra_keys: Sequence[str] = (),
    ) -> DataFrame:
        """Compute named SQL aggregates, grouped by the context's keys and ``extra_keys``.

        A date can contribute to many groups, such as every later day in a year-to-date period,
        so additive measures are pre-aggregated by day before the calendar join.
        """
        df, keys = self.rows(table), [*self.keys(table), *extra_keys]
        aggregates = [F.expr(sql).alias(name) for name, sql in exprs.items()]
        if table in DATED_TABLES and (self.periods or self._in_use(CALENDAR)):
            if additive:
                daily_keys = [
                    key for key in keys if key in df.columns and key != FACT_DATE
                ]
                df = df.groupBy(FACT_DATE, *daily_keys).agg(*aggregates)
                aggregates = [F.sum(name).alias(name) for name in exprs]
            df = self._on_calendar(df)
        return df.groupBy(*keys).agg(*aggregates)

    @property
    def counts_days_often(self) -> bool:
        """Whether groups can overlap in time. If so, each group is a contiguous date range."""
        return any(isinstance(period, ToDate | Trailing) for period in self.periods)

    def count_distinct_in_ranges(
        self, table: str, value_expr: str, name: str
    ) -> DataFrame:
        """Count distinct values of ``value_expr`` in each group's date range, as column ``name``.

        A value is counted on its first date in a range, i.e. when its previous occurrence, if any,
        precedes the range. This way only counts per (date, previous date) pair are joined to the
        calendar, never the fact rows.
        """
        df, keys = self.rows(table), self.keys(table)
        fact_keys = [key for key in keys if key in df.columns]
        previous_date = F.lag(FACT_DATE).over(
            Window.partitionBy(*fact_keys, "member").orderBy(FACT_DATE)
        )
        pair_counts_df = (
            df.select(*fact_keys, FACT_DATE, F.expr(value_expr).alias("member"))
            .dropna(subset=[FACT_DATE, "member"])
            .distinct()
            .withColumn("previous", previous_date)
            .groupBy(*fact_keys, FACT_DATE, "previous")
            .count()
        )
        dates_df = self._days()
        window = Window.partitionBy(*self.keys_in(dates_df))
        ranges_df = F.broadcast(
            dates_df.withColumn("first", F.min(FACT_DATE).over(window))
        )
        first_seen_df = pair_counts_df.join(ranges_df, FACT_DATE).where(
            "previous IS NULL OR previous < first"
        )
        return first_seen_df.groupBy(*keys).agg(F.sum("count").alias(name))

    def _with_keys(self, table: str) -> DataFrame:
        """Load a table and join any required keys it lacks from its key source table."""
        df = self.warehouse.table(table)
        if table not in KEY_SOURCE_TABLES:
            return df
        required_keys = {
            key for lookup, key in JOIN_KEYS[table].items() if self._in_use(lookup)
        }
        if self.periods or self._in_use(CALENDAR):
            required_keys.add(FACT_DATE)
        if missing := sorted(required_keys.difference(df.columns)):
            join_key = JOIN_KEYS[table][KEY_SOURCE_TABLES[table]]
            lookup_df = self.warehouse.table(KEY_SOURCE_TABLES[table]).select(
                join_key, *missing
            )
            return join_lookup(df, lookup_df, join_key, "left")
        return df

    def _in_use(self, table: str) -> list[str]:
        """Return the table's attributes that this context groups or filters by."""
        referenced = dict.fromkeys(
            [*self.by, *(attribute for attribute, _ in self.filters)]
        )
        return [
            attribute
            for attribute in referenced
            if get_source_table(attribute) == table
        ]

    def _days(self) -> DataFrame:
        """Return each group's dates. The size depends on the calendar and period, not the facts."""
        calendar_df = self.warehouse.table(CALENDAR)
        dates_df = self.apply_filters(calendar_df).select(
            *self.keys_in(calendar_df), F.col("date_key").alias(FACT_DATE)
        )
        for period in self.periods:
            dates_df = period.apply(dates_df)
        return dates_df

    def _on_calendar(self, df: DataFrame) -> DataFrame:
        """Join to the calendar. Undated rows are kept only if no period or date filter applies."""
        has_date_filter = self.periods or any(
            get_source_table(name) == CALENDAR for name, _ in self.filters
        )
        return df.join(
            F.broadcast(self._days()), FACT_DATE, "inner" if has_date_filter else "left"
        )


def _resolve_attribute(name: str) -> Column:
    return F.expr(ATTRIBUTES[name][1]).alias(name)
