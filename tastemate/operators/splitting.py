"""Sequential id assignment, and a train/test split with exact proportions both overall and per user."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from tastemate.operators.frames import PAIR_KEYS
from tastemate.operators.ranking import rank_across_tasks

TRAIN, TEST = "train", "test"

# Hold out every Nth pair for the test set.
TEST_EVERY = 5


def with_sequential_ids(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Add ``id_col`` with consecutive ids from 1 in ascending ``key`` order. Keys must be unique."""
    return rank_across_tasks(df, [], [key]).withColumnRenamed("place", id_col)


def split_pairs(
    pairs: DataFrame, seed: int = 0, test_every: int = TEST_EVERY
) -> DataFrame:
    """Label distinct ``user_id, movie_id`` pairs as train or test in ``set_name``, using systematic sampling.

    Users are ordered pseudo-randomly, as are each user's pairs, and every ``test_every``-th pair is held out.
    The test fraction is exact, rounded down overall and down or up per user, and every pair is equally likely to be
    selected. The sort is range-partitioned, so a user may span any number of tasks. The split depends only on the
    seed and the ids.
    """
    if test_every < 1:
        raise ValueError("One pair in a positive number of them is held out.")
    seed_col = lit(seed).cast("bigint")
    random_order = [
        xxhash64(seed_col, "user_id"),
        "user_id",
        xxhash64(seed_col, *PAIR_KEYS),
        "movie_id",
    ]
    set_name = when(col("place") % test_every == 0, TEST).otherwise(TRAIN)
    return rank_across_tasks(pairs, [], random_order).select(
        *pairs.columns, set_name.alias("set_name")
    )
