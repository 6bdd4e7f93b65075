"""Hot keys are detected and distributed across tasks, and rankings remain exact."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from tastemate.operators.ranking import (
    rank_across_tasks,
    top_per_group,
    get_value_at_position,
)
from tastemate.operators.skew import (
    find_hot_keys,
    repeated_join,
    salted_join,
    with_key_totals,
)
from tastemate.sources.tables import create_literal_table
from tests.compare import assert_tables_equal


@pytest.fixture
def facts(spark, set_limits):
    """Return a skewed fact table in which a third of the rows have key -7 and some have a null key."""
    set_limits(small_table_bytes=0, hot_key_rows=100)
    key_expr = "CASE WHEN id % 3 = 0 THEN -7 WHEN id % 50 != 1 THEN id % 50 END AS key"
    return spark.range(1500).selectExpr(key_expr, "id", "id * 37 % 11 AS score")


def test_hot_key_is_salted_evenly(facts):
    hot_keys = find_hot_keys(facts, "key")
    assert hot_keys.values == (-7,)
    assert (
        hot_keys.salt(facts)
        .groupBy("key", "salt")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 100
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_joins_match_plain_joins(spark, facts, how):
    lookup = create_literal_table(
        spark, [(-7, "a"), (-7, "b"), (2, "c"), (99, "d")], "key bigint, label string"
    )
    assert_tables_equal(
        salted_join(facts, lookup, "key", how), facts.join(lookup, "key", how)
    )
    with repeated_join(facts, "key") as join:
        assert_tables_equal(join(lookup, how), facts.join(lookup, "key", how))


def test_hot_key_totals_match_window_sum(facts):
    totals = with_key_totals(
        facts, "key", lambda df, add_totals: add_totals(df, total=F.sum("score"))
    )
    assert_tables_equal(
        totals,
        facts.withColumn("total", F.sum("score").over(Window.partitionBy("key"))),
    )


def test_rank_across_tasks_matches_window_row_number(spark, facts):
    order_by = [desc("score"), "id"]
    df = facts.filter("key IS NOT NULL")
    expected = df.withColumn(
        "place",
        row_number().over(Window.partitionBy("key").orderBy(*order_by)).cast("bigint"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert_tables_equal(rank_across_tasks(df, ["key"], order_by), expected)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_small_top_n_limit_is_applied_before_shuffle(facts, capsys):
    top_per_group(facts, ["key"], [desc("score"), "id"], 5).explain()
    pre_shuffle_plan = capsys.readouterr().out.partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize("position", [0, 1, 150, 299, 300, 301, 599])
def test_get_value_at_position_matches_sorted_order(spark, position):
    rng = random.Random(0)
    values = [rng.randint(-(10**9), 10**9) for _ in range(300)] + [
        -65537,
        -65536,
        -1,
        0,
        65535,
        65536,
    ] * 50
    df = create_literal_table(spark, [(value,) for value in values], "value bigint")
    assert get_value_at_position(df, col("value"), position) == sorted(values)[position]
