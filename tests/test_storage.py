"""Table and model writes are resumable and idempotent, and incremental updates match full rebuilds."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from tastemate.plans import neighbours_sql
from tastemate.sources import model_store
from tastemate.sources.model_store import ModelStore
from tastemate.sources.scratch import (
    materialize,
    scratch_scope,
    get_checkpoint_dir,
    write_table,
)
from tastemate.sources.tables import read_table, create_literal_table
from tests.compare import assert_tables_equal, run_sql
from tests.samples import day, write_tables


def create_changes_df(spark, *rows):
    return create_literal_table(spark, rows, "id int, name string, is_deleted boolean")


def list_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*"))


def test_interrupted_build_publishes_nothing_and_resumes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    store = ModelStore(spark, str(tmp_path))
    rating_log = read_table(spark, awkward_dir, "ratings")

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(model_store, "nearest_neighbours", interrupt)
        store.build(rating_log)
    with pytest.raises(FileNotFoundError):
        store.load()
    with monkeypatch.context() as patch:
        patch.setattr(model_store, "normalize", interrupt)
        store.build(rating_log)
    assert_tables_equal(
        store.load().neighbour_lists(),
        run_sql(neighbours_sql.BUILD_MODEL_STORE, awkward_dir),
    )

    files_before = list_files(tmp_path)
    store.build(rating_log)
    assert list_files(tmp_path) == files_before
    store.build(rating_log.filter("user_id = 200"), k=2)
    model = store.load()
    assert (model.k, model.global_mean, model.users.count()) == (
        2,
        pytest.approx(3.3),
        1,
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    with scratch_scope(spark):
        scratch_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        output = write_table(spark.range(3), str(tmp_path / "output"), "numbers")
        assert scratch_file.exists() and scratch_file.is_relative_to(
            urlparse(get_checkpoint_dir(spark)).path
        )
    assert not scratch_file.exists()
    assert output.count() == 3


def test_existing_output_is_not_overwritten(spark, tmp_path):
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(3), str(tmp_path), "numbers")
