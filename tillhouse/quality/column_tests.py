"""Declarative column tests, and a runner that stores the failing rows.

Nulls fail only ``not_null``. Failures are warnings and do not stop other tests or the run.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.repeats import build_duplicate_key_filter, split_by_filter
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.anomalies import find_duplicate_combinations
from tillhouse.session import map_concurrently
from tillhouse.sources.scratch import materialize

_TEST_ID_COLUMNS = ("table_name", "column_name", "test_name")


@dataclass(frozen=True)
class RowTest:
    """A test evaluated on each row independently. A table's row tests share one scan."""

    table: str
    column: str
    name: str
    fails: Callable[[Column], Column]


@dataclass(frozen=True)
class TableTest:
    """A test evaluated across rows. Each returned row counts as ``weight`` failures."""

    table: str
    column: str
    name: str
    failing_rows: Callable[[Warehouse], DataFrame]
    weight: str = "1"


ColumnTest = RowTest | TableTest


def not_null(table: str, *columns: str) -> list[ColumnTest]:
    """Build a not-null test for each column. Empty strings pass."""
    return [RowTest(table, column, "not_null", F.isnull) for column in columns]


def accepted_values(table: str, column: str, values: Sequence) -> ColumnTest:
    """Build a case-sensitive test that the column contains only ``values``."""
    return RowTest(table, column, "accepted_values", lambda value: ~value.isin(*values))


def between(
    table: str, column: str, low: float, high: float | None = None
) -> ColumnTest:
    """Build an inclusive range test. Omit ``high`` for no upper bound."""

    def is_out_of_range(value: Column) -> Column:
        return value < low if high is None else ~value.between(low, high)

    return RowTest(table, column, "between", is_out_of_range)


def unique(table: str, column: str) -> ColumnTest:
    """Build a uniqueness test that fails every row with a duplicated value.

    Each duplicated value is stored once with its ``row_count``. Hashes are counted first, so only
    candidate duplicates are shuffled.
    """

    def find_failing_rows(warehouse: Warehouse) -> DataFrame:
        df = warehouse.table(table).dropna(subset=column)
        candidates, _ = split_by_filter(
            df, build_duplicate_key_filter(df, [column]), [column]
        )
        return find_duplicate_combinations(candidates, [column])

    return TableTest(table, column, "unique", find_failing_rows, weight="row_count")


def unique_key(table: str, *columns: str) -> list[ColumnTest]:
    """Build uniqueness and not-null tests for each column separately, not as a composite key."""
    return [*[unique(table, column) for column in columns], *not_null(table, *columns)]


def relationship(
    table: str, column: str, parent: str, parent_key: str | None = None
) -> ColumnTest:
    """Build a foreign key test against ``parent``. ``parent_key`` defaults to ``column``.

    Only distinct keys are shuffled. Once the orphan keys are materialized, they are usually known
    to be small enough to broadcast, so finding their rows takes at most one scan.
    """

    def find_failing_rows(warehouse: Warehouse) -> DataFrame:
        child_df, parent_df = warehouse.tables(table, parent)
        parent_keys = parent_df.select(F.col(parent_key or column).alias(column))
        orphan_keys = materialize(
            child_df.select(column)
            .dropna()
            .distinct()
            .join(parent_keys, column, "anti")
        )
        return join_lookup(child_df, orphan_keys, column, "semi").select(
            *child_df.columns
        )

    return TableTest(table, column, "relationships", find_failing_rows)


def run_suite(
    warehouse: Warehouse, suite: str, tests: Sequence[ColumnTest]
) -> DataFrame:
    """Run the tests and return one result per test, stored as ``<suite>_test_results``.

    The failing rows are stored as JSON in ``<suite>_test_failures``, once per test they fail.
    """

    def run_table_test(test: TableTest) -> DataFrame:
        return _build_failure_records(
            test.failing_rows(warehouse), F.array(_build_test_id(test)), test.weight
        )

    row_tests = [test for test in tests if isinstance(test, RowTest)]
    table_tests = [test for test in tests if isinstance(test, TableTest)]
    failure_dfs = map_concurrently(warehouse.spark, run_table_test, table_tests)
    for table in dict.fromkeys(test.table for test in row_tests):
        tests_for_table = [test for test in row_tests if test.table == table]
        failure_dfs.append(_scan(warehouse.table(table), tests_for_table))
    failures = warehouse.store.overwrite(
        f"{suite}_test_failures", union_all(failure_dfs)
    )

    declared_tests = create_literal_df(
        warehouse.spark,
        [(test.table, test.column, test.name) for test in tests],
        ", ".join(f"{name} string" for name in _TEST_ID_COLUMNS),
    )
    failure_counts = failures.groupBy(*_TEST_ID_COLUMNS).agg(
        F.sum("failures").alias("failures")
    )
    results = declared_tests.join(
        failure_counts, list(_TEST_ID_COLUMNS), "left"
    ).select(
        *_TEST_ID_COLUMNS,
        F.zeroifnull("failures").alias("failures"),
        F.when(F.col("failures") > 0, "warn").otherwise("pass").alias("status"),
    )
    return warehouse.store.overwrite(f"{suite}_test_results", results)


def _build_test_id(test: ColumnTest) -> Column:
    values = (test.table, test.column, test.name)
    return F.struct(
        *[F.lit(value).alias(name) for name, value in zip(_TEST_ID_COLUMNS, values)]
    )


def _scan(df: DataFrame, tests: Sequence[RowTest]) -> DataFrame:
    """Evaluate a table's row tests in one scan and return the failure records."""
    failed_test_ids = [
        F.when(test.fails(F.col(test.column)), _build_test_id(test)) for test in tests
    ]
    failing_rows = df.where(F.coalesce(*failed_test_ids).isNotNull())
    return _build_failure_records(
        failing_rows, F.array_compact(F.array(*failed_test_ids))
    )


def _build_failure_records(
    df: DataFrame, failed_tests: Column, weight: str = "1"
) -> DataFrame:
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    failure_count = F.expr(weight).cast("bigint")
    return df.select(
        F.inline(failed_tests),
        row_json.alias("failing_row"),
        failure_count.alias("failures"),
    )
