"""A versioned store of neighbour models that supports resumable builds and is always safe to read.

Layout::

    builds/<fingerprint>/deviations, users, neighbours-<k>     stage outputs, each written at most once
    published/<number>.json                                    parameters, global mean and stage locations

The fingerprint is a content hash of the ratings, so a restarted build reuses its committed stages and a build
from different ratings never does. A model becomes visible only in the final step, when its JSON file is published.
"""

import json
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastemate.constants import DEFAULT_K
from tastemate.operators.matrix import RatingMatrix, normalize
from tastemate.operators.model import NeighbourModel
from tastemate.operators.neighbours import Neighbourhood, nearest_neighbours
from tastemate.operators.similarity import cosine_similarity
from tastemate.session import run_in_parallel
from tastemate.sources.files import (
    list_committed_folders,
    glob_paths,
    write_text_atomically,
    read_text,
    write_committed_parquet,
)

_ROW_HASH = "xxhash64(user_id, movie_id, rating, rated_at, user_id IS NULL, movie_id IS NULL, rating IS NULL)"


class ModelStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def build(self, rating_log: DataFrame, k: int = DEFAULT_K) -> None:
        """Train on a rating log and publish the model."""
        self.publish(self.train(rating_log, k))

    def train(self, rating_log: DataFrame, k: int = DEFAULT_K) -> dict:
        """Train and store a model without publishing it, reusing committed stages, and return its description."""
        fingerprint = (
            f"md5(concat_ws(':', count(*), sum(cast({_ROW_HASH} AS decimal(28, 0)))))"
        )
        build_path = "builds/" + rating_log.selectExpr(fingerprint).first()[0]
        deviations = self._stage(
            f"{build_path}/deviations", lambda: normalize(rating_log)
        )
        matrix = RatingMatrix.from_entries(self._read(deviations))
        users, neighbours = run_in_parallel(
            self.spark,
            lambda: self._stage(f"{build_path}/users", lambda: matrix.users),
            lambda: self._stage(
                f"{build_path}/neighbours-{k}",
                lambda: nearest_neighbours(cosine_similarity(matrix), Neighbourhood(k)),
            ),
        )
        return {
            "parameters": {"k": k, "similarity": "cosine", "include_self": False},
            "global_mean": matrix.global_mean,
            "tables": {
                "users": users,
                "deviations": deviations,
                "neighbours": neighbours,
            },
        }

    def publish(self, description: dict) -> None:
        """Publish a trained model as the live version. Does nothing if it is already live."""
        if not self.is_live(description):
            write_text_atomically(
                self.spark,
                self._file(self.version() + 1),
                json.dumps(description, indent=2),
            )

    def is_live(self, description: dict) -> bool:
        return (
            self.version() >= 0
            and self._description(self.version())["tables"] == description["tables"]
        )

    def version(self) -> int:
        """Return the version of the live model, or -1 if none has been published."""
        published = glob_paths(self.spark, f"{self.path}/published/*.json")
        return (
            int(published[-1].rpartition("/")[2].removesuffix(".json"))
            if published
            else -1
        )

    def load(self, version: int | None = None) -> NeighbourModel:
        """Load a published model, by default the live version. This is read-only and does not scan the ratings."""
        version = self.version() if version is None else version
        if version < 0:
            raise FileNotFoundError(f"No model has been published in {self.path}.")
        return self.open(self._description(version))

    def open(self, description: dict) -> NeighbourModel:
        tables = {
            name: self._read(metadata)
            for name, metadata in description["tables"].items()
        }
        return NeighbourModel(
            **tables,
            global_mean=description["global_mean"],
            k=description["parameters"]["k"],
        )

    def _stage(self, name: str, rows: Callable[[], DataFrame]) -> dict:
        """Return the path and schema of a stage's committed output, running the stage first if there is none."""
        if committed := list_committed_folders(self.spark, f"{self.path}/{name}/*"):
            attempt_id = committed[0].rpartition("/")[2]
            df = self.spark.read.parquet(committed[0])
        else:
            attempt_id, df = uuid4().hex, rows()
            write_committed_parquet(df, f"{self.path}/{name}/{attempt_id}")
        return {
            "path": f"{name}/{attempt_id}",
            "schema": df.schema.toNullable().toDDL(),
        }

    def _read(self, metadata: dict) -> DataFrame:
        return self.spark.read.schema(StructType.fromDDL(metadata["schema"])).parquet(
            f"{self.path}/{metadata['path']}"
        )

    def _file(self, version: int) -> str:
        return f"{self.path}/published/{version:010d}.json"

    def _description(self, version: int) -> dict:
        return json.loads(read_text(self.spark, self._file(version)))
