"""Check bounds on table scans and on the scratch tables that iterative algorithms leave in shared storage."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc
from tastemate.learning.factors import FactorModel, FactorSettings
from tastemate.learning.offsets import fit_offsets
from tastemate.operators.components import find_component_roots
from tastemate.operators.matrix import normalize
from tastemate.operators.ranking import with_running_total
from tastemate.sources import scratch
from tastemate.sources.tables import read_table
from tests.compare import assert_rows_equal
from tests.samples import day, build_rating_matrix, generate_random_ratings


@pytest.fixture
def live_tables(tmp_path, monkeypatch):
    """Record the number of existing scratch tables each time a new one is created."""
    counts = []

    def fake_new_folder(spark, name: str) -> str:
        counts.append(len(list(tmp_path.glob("scratch-*"))))
        return str(tmp_path / f"{name}-{len(counts)}")

    monkeypatch.setattr(scratch, "new_folder", fake_new_folder)
    return counts


def test_hot_user_key_adds_no_extra_ratings_scans(
    spark, set_limits, awkward_dir, live_tables, capsys
):
    set_limits(small_table_bytes=0, hot_key_rows=20)
    normalize(read_table(spark, awkward_dir, "ratings")).explain("formatted")
    assert len(re.findall(r"Location:.*ratings\.parquet", capsys.readouterr().out)) == 1
    assert len(live_tables) == 1


def test_training_loops_retain_only_latest_state(spark, live_tables, tmp_path):
    matrix = build_rating_matrix(spark, generate_random_ratings(0, 30, 20, 6))
    FactorModel.fit(matrix, str(tmp_path / "factors"), FactorSettings(tolerance=0.01))
    fit_offsets(matrix, tolerance=1e-4)
    assert len(live_tables) > 8 and max(live_tables) == 2


def test_long_chain_contracts_in_few_iterations_and_leaves_one_table(
    spark, set_limits, live_tables, tmp_path
):
    set_limits(hot_key_rows=30)
    edges = spark.range(599).filter("id != 299").selectExpr("id AS a", "id + 1 AS b")
    components = (
        find_component_roots(edges).groupBy("root").agg(F.min("node"), count("*"))
    )
    assert_rows_equal(components.drop("root"), [(0, 300), (300, 300)])
    assert 6 < len(live_tables) < 25 and len(list(tmp_path.glob("scratch-*"))) == 1


def test_running_total_across_range_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        totals = with_running_total(spark.range(100), [desc("id")], "id")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_rows_equal(totals, [(n, sum(range(n, 100))) for n in range(100)])
