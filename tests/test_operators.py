"""Test block-wise operators against Python references on data with ties, nulls and skew."""

from collections import Counter
from datetime import date
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_by_key, collect_rows
from tillhouse.operators.distribution import compute_exact_quantiles, rank_by_amount
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.holdout import mark_holdout
from tillhouse.operators.joins import join_lookup, join_null_safe
from tillhouse.operators.periods import fill_date_gaps
from tillhouse.operators.ranking import get_top_n_per_group, get_top_n
from tillhouse.operators.running import add_row_numbers, add_running_totals
from tillhouse.sources.scratch import materialize

GROUPS = ("a", "b", None)


@pytest.fixture(scope="module")
def amounts():
    rng = Random(3)
    cents = [rng.choice([0, 999, rng.randint(-900_000, 2_000_000)]) for _ in range(400)]
    return [
        (key, rng.choice(GROUPS), Decimal(value).scaleb(-2))
        for key, value in enumerate(cents)
    ]


@pytest.fixture(scope="module")
def table(spark, amounts):
    df = create_literal_df(spark, amounts, "id int, grp string, amount decimal(18,2)")
    return materialize(df.repartition(5))


def test_running_totals_span_blocks_and_reset_per_group(table, amounts):
    totals_df = add_running_totals(
        table,
        {"amount": F.col("amount")},
        [F.col("id")],
        F.floor(F.col("id") / 37),
        ["grp"],
    )
    assert collect_by_key(totals_df, "id", "running_amount", "total_amount") == {
        key: (
            sum(
                amount
                for row_key, row_group, amount in amounts
                if row_group == group and row_key <= key
            ),
            sum(amount for _, row_group, amount in amounts if row_group == group),
        )
        for key, group, _ in amounts
    }


def test_rows_are_numbered_in_order_across_partitions(table, amounts, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    actual = collect_by_key(
        add_row_numbers(table, ["amount"]), "row_position", "amount", "total_rows"
    )
    sorted_amounts = sorted(amount for *_, amount in amounts)
    assert actual == {
        position: (amount, 400)
        for position, amount in enumerate(sorted_amounts, start=1)
    }


def test_exact_quantiles_match_numpy_interpolation(table, amounts):
    quantiles = {"least": 0.0, "q1": 0.25, "median": 0.5, "p93": 0.93, "most": 1.0}
    expected = []
    for group in GROUPS:
        values = [
            float(amount) for _, row_group, amount in amounts if row_group == group
        ]
        expected.append(
            (group, *np.quantile(values, list(quantiles.values())).tolist())
        )
    assert_same_rows(
        collect_rows(compute_exact_quantiles(table, "amount", quantiles, ["grp"])),
        expected,
    )


def test_tied_amounts_have_same_rank_and_cumulative_share(table, amounts):
    values = [amount for *_, amount in amounts]
    expected = [
        (
            key,
            1 + sum(value > amount for value in values),
            float(sum(value for value in values if value >= amount) / sum(values)),
        )
        for key, _, amount in amounts
    ]
    ranked_df = rank_by_amount(table, "amount").select(
        "id", "amount_rank", "cumulative_share"
    )
    assert_same_rows(collect_rows(ranked_df), expected)


def test_holdout_is_20_percent_per_class_regardless_of_partitioning(table):
    split = collect_by_key(mark_holdout(table, "id", "grp"), "id", "grp", "is_test")
    repartitioned_df = table.repartition(3, "amount").sortWithinPartitions(F.desc("id"))
    assert (
        collect_by_key(
            mark_holdout(repartitioned_df, "id", "grp"), "id", "grp", "is_test"
        )
        == split
    )
    counts = Counter(split.values())
    for label in ("a", "b"):
        assert (
            abs(counts[label, True] - (counts[label, True] + counts[label, False]) / 5)
            < 1
        )
    assert counts[None, True] == 0


def test_top_n_assigns_unique_ranks(table, amounts):
    order_by = [F.desc("amount"), F.asc("id")]
    sorted_rows = sorted(amounts, key=lambda row: (-row[2], row[0]))
    assert collect_by_key(get_top_n(table, 200, order_by), "list_rank", "id") == {
        rank: row[0] for rank, row in enumerate(sorted_rows[:200], start=1)
    }
    second_ranked_df = get_top_n_per_group(table, ["grp"], 2, order_by, "place").where(
        "place = 2"
    )
    assert collect_by_key(second_ranked_df, "grp", "id") == {
        group: [key for key, row_group, _ in sorted_rows if row_group == group][1]
        for group in GROUPS
    }


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_standard_join(spark, table, how):
    lookup_df = create_literal_df(
        spark, [("a", 1), (None, 2), ("c", 3)], "grp string, extra int"
    )
    joined_df = join_lookup(table, lookup_df, "grp", how)
    expected_df = table.join(lookup_df, "grp", how)
    assert_same_rows(
        collect_rows(joined_df.select(*expected_df.columns)), collect_rows(expected_df)
    )


def test_null_safe_join_matches_null_keys(spark, table, amounts):
    null_key_df = create_literal_df(spark, [(None,)], "grp string")
    matched_df = join_null_safe(table, null_key_df, ["grp"], "semi")
    assert_same_rows(
        collect_rows(matched_df), [row for row in amounts if row[1] is None]
    )


def test_fills_date_gaps_between_first_and_last_period(spark):
    november = date(2016, 11, 1)
    february = date(2017, 2, 1)
    monthly_df = create_literal_df(
        spark, [(february, 2), (november, 1)], "month date, orders int"
    )
    assert collect_by_key(
        fill_date_gaps(monthly_df, "month", "month"), "month", "orders"
    ) == {
        november: 1,
        date(2016, 12, 1): None,
        date(2017, 1, 1): None,
        february: 2,
    }
