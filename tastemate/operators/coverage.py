"""Greedy maximum coverage: select a few movies that connect a new user to as many existing users as possible.

A movie *covers* the users whose rating of it differs from their own mean, since it contributes to a similarity only for
them. Each greedy step picks the movie with the highest marginal gain, that is, the most users not yet covered.

Marginal gains can only decrease as movies are picked, so one pass over the ratings can make several picks. Spark
computes the gains, then counts the users per combination of the top candidates. Picks are made from that histogram
while the best candidate still beats the last computed gain of the best non-candidate. Covered users are then dropped,
so each pass reads less data than the previous one. The result is the same as running one pass per pick.
"""

from collections.abc import Iterator
from itertools import accumulate, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    lit,
)

from tastemate.constants import NEUTRAL_DEVIATION, STARTER_PROFILE_SIZE
from tastemate.operators.frames import PAIR_KEYS
from tastemate.operators.matrix import RatingMatrix
from tastemate.operators.skew import find_hot_keys, salted_join
from tastemate.sources.scratch import (
    materialize,
    drop_scratch_tables,
    scratch_scope,
    replace_materialized,
)
from tastemate.sources.tables import create_literal_table

# Candidates per pass. Their histogram is collected to the driver and has at most 2 ** N_LEADERS rows of two numbers.
N_LEADERS = 20


class _MarginalGain(NamedTuple):
    movie_id: int
    n_users: int

    @property
    def standing(self) -> tuple[int, int]:
        return self.n_users, -self.movie_id


def select_max_coverage_movies(
    matrix: RatingMatrix, catalogue: DataFrame, n: int = STARTER_PROFILE_SIZE
) -> DataFrame:
    """Return ``place, movie_id, title, n_new_users, n_reached, share_reached`` for up to ``n`` catalogue movies.

    Ties are broken by lowest id. Selection stops early when no movie covers a new user, so the result may be empty.
    The share is relative to all users with a rating, including those whose ratings are all equal and who therefore
    cannot be covered.
    """
    spark, selected = catalogue.sparkSession, []
    non_neutral = matrix.entries.filter(
        F.abs(col("rating") - col("mean_rating")) > NEUTRAL_DEVIATION
    ).select(*PAIR_KEYS)
    with scratch_scope(spark):
        unreached = materialize(
            salted_join(non_neutral, catalogue.select("movie_id"), "movie_id", "semi")
        )
        hot_keys = find_hot_keys(unreached, "user_id")
        while len(selected) < n and (gains := _highest_gains(unreached)):
            bits = {
                gain.movie_id: 1 << index
                for index, gain in enumerate(gains[:N_LEADERS])
            }
            masks = materialize(_build_coverage_masks(unreached, list(bits)))
            best_excluded = gains[N_LEADERS] if len(gains) > N_LEADERS else None
            picks = list(
                islice(
                    _iter_greedy_picks(
                        masks.groupBy("mask").count().toArrow(), bits, best_excluded
                    ),
                    n - len(selected),
                )
            )
            selected += picks
            if best_excluded is None or len(selected) == n:
                break
            reached = masks.filter(
                col("mask").bitwiseAND(sum(bits[gain.movie_id] for gain in picks)) != 0
            )
            unreached = replace_materialized(
                unreached,
                salted_join(
                    unreached, reached.select("user_id"), "user_id", "anti", hot_keys
                ),
            )
            drop_scratch_tables(masks)

    totals = accumulate(gain.n_users for gain in selected)
    rows = [
        (rank, *gain, total, total / matrix.n_users)
        for rank, (gain, total) in enumerate(zip(selected, totals), 1)
    ]
    schema = "place int, movie_id bigint, n_new_users bigint, n_reached bigint, share_reached double"
    ranked_movies = catalogue.select("movie_id", "title").join(
        broadcast(create_literal_table(spark, rows, schema)), "movie_id"
    )
    return ranked_movies.select(
        "place", "movie_id", "title", "n_new_users", "n_reached", "share_reached"
    )


def _highest_gains(unreached: DataFrame) -> list[_MarginalGain]:
    """Return the gains of the top candidates in descending order, followed by that of the best non-candidate."""
    gains = unreached.groupBy("movie_id").count().orderBy(desc("count"), "movie_id")
    return [_MarginalGain(*row) for row in gains.limit(N_LEADERS + 1).collect()]


def _build_coverage_masks(unreached: DataFrame, candidate_ids: list[int]) -> DataFrame:
    """Return ``user_id, mask``, with one bit set for each candidate movie that covers the user."""
    bit_index = (
        array_position(lit(candidate_ids).cast("array<bigint>"), col("movie_id")).cast(
            "int"
        )
        - 1
    )
    mask = bit_or(call_function("shiftleft", lit(1), bit_index)).alias("mask")
    return (
        unreached.filter(col("movie_id").isin(candidate_ids))
        .groupBy("user_id")
        .agg(mask)
    )


def _iter_greedy_picks(
    histogram: pa.Table, bits: dict[int, int], best_excluded: _MarginalGain | None
) -> Iterator[_MarginalGain]:
    """Yield greedy picks from the candidates while no other movie could be better. The first pick always qualifies."""
    masks, counts = histogram["mask"].to_numpy(), histogram["count"].to_numpy()
    while len(masks):
        gains = (
            _MarginalGain(movie_id, int(counts[masks & bit != 0].sum()))
            for movie_id, bit in bits.items()
        )
        best = max(gains, key=lambda gain: gain.standing)
        if best_excluded is not None and best_excluded.standing > best.standing:
            return
        yield best
        is_unreached = masks & bits[best.movie_id] == 0
        masks, counts = masks[is_unreached], counts[is_unreached]
