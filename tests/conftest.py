"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tastemate.operators import classes, pruning
from tastemate.operators.products import Product
from tastemate.session import SETTING_PREFIX, get_session
from tests import samples

# On tiny tables, the optimizing JIT compiler, large memory pages, per-partition shuffle files and detailed plan logs
# only add overhead.
SMALL_DATA_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.buffer.pageSize": "1m",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = get_session("tastemate-tests", settings | SMALL_DATA_SPARK_CONF)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def set_limits(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Lower size thresholds for one test so that tiny tables exercise the large-table code paths."""
    overridden_keys = set()

    def apply_limits(**limits: int) -> None:
        for name, value in limits.items():
            overridden_keys.add(SETTING_PREFIX + name)
            spark.conf.set(SETTING_PREFIX + name, str(value))

    yield apply_limits
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def multiplications(monkeypatch: pytest.MonkeyPatch) -> list[tuple[float, bool]]:
    """Record the cost of each matrix product (direct, pruned or tiled by class) and whether its lists were split."""
    calls = []
    original_compute = Product.compute
    original_walk = pruning.walk_lists
    original_in_tiles = classes.in_tiles

    def spy_compute(product, request):
        calls.append((product.load.work, product.n_cut_lists > 0))
        return original_compute(product, request)

    def spy_walk_lists(product, request):
        result = original_walk(product, request)
        calls.append((result.work, True))
        return result

    def spy_in_tiles(rows, n_blocks, columns, *args):
        calls.append(
            (
                rows.count() * sum(len(column.vector) for column in columns.collect()),
                True,
            )
        )
        return original_in_tiles(rows, n_blocks, columns, *args)

    monkeypatch.setattr(Product, "compute", spy_compute)
    monkeypatch.setattr(pruning, "walk_lists", spy_walk_lists)
    monkeypatch.setattr(classes, "in_tiles", spy_in_tiles)
    return calls


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"))
