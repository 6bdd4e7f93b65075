"""Loaders for the inputs shared by most queries."""

import json

from pyspark.sql import DataFrame, SparkSession

from tastemate.operators.matrix import RatingMatrix, build_train_and_test
from tastemate.operators.model import NeighbourModel
from tastemate.sources.files import glob_paths, write_text_atomically, read_text
from tastemate.sources.model_store import ModelStore
from tastemate.sources.scratch import new_folder
from tastemate.sources.tables import read_table


def load_training_matrix(spark: SparkSession, data_dir: str) -> RatingMatrix:
    return RatingMatrix.build(read_table(spark, data_dir, "ratings"))


def load_matrix_and_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[RatingMatrix, DataFrame]:
    return build_train_and_test(
        read_table(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "holdout_ratings"),
    )


def load_live_model(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> NeighbourModel:
    """Load the store's live model. The rating log is read only to build the first version if the store is empty."""
    return _get_initialized_store(
        spark, data_dir, model_dir or new_folder(spark, "model")
    ).load()


def load_pinned_model(
    spark: SparkSession, data_dir: str, model_dir: str | None, stream_dir: str
) -> NeighbourModel:
    """Load the model version that was live when the stream in ``stream_dir`` first started, ignoring later versions."""
    pin_path = f"{stream_dir}/model.json"
    if not glob_paths(spark, pin_path):
        store = _get_initialized_store(
            spark, data_dir, model_dir or f"{stream_dir}/model"
        )
        write_text_atomically(
            spark,
            pin_path,
            json.dumps({"store": store.path, "version": store.version()}),
        )
    pinned = json.loads(read_text(spark, pin_path))
    if model_dir not in (None, pinned["store"]):
        raise ValueError(
            f"The stream in {stream_dir} is bound to a model in {pinned['store']}. Start a new stream."
        )
    return ModelStore(spark, pinned["store"]).load(pinned["version"])


def _get_initialized_store(
    spark: SparkSession, data_dir: str, model_dir: str
) -> ModelStore:
    store = ModelStore(spark, model_dir)
    if store.version() < 0:
        store.build(read_table(spark, data_dir, "ratings"))
    return store
