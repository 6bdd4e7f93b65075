"""Builders for small test tables. All ratings, titles and malformed lines are synthetic."""

import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tastemate.operators.matrix import RatingMatrix
from tastemate.sources.tables import SCHEMAS, create_literal_table

NAN = float("nan")
START_TIME = datetime(2023, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset_days: float) -> datetime:
    return START_TIME + timedelta(days=offset_days)


def build_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        (column, _ARROW_TYPES[spark_type]) for column, spark_type in fields
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(output_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write every table in ``SCHEMAS`` as Parquet. Tables that are not provided are written empty."""
    output_dir.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            build_arrow_table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def generate_random_ratings(
    seed: int, n_users: int, n_movies: int, max_per_user: int
) -> list[tuple[int, int, float]]:
    """Generate ratings for distinct (user, movie) pairs.

    Whole-star values make ties, zero-variance users and negative similarities common.
    """
    rng = random.Random(seed)
    return [
        (user, movie, float(rng.randint(1, 5)))
        for user in range(1, n_users + 1)
        for movie in rng.sample(range(1, n_movies + 1), rng.randint(1, max_per_user))
    ]


def generate_clustered_ratings(
    n_clusters: int, n_members: int = 30, n_movies: int = 20
) -> list[tuple[int, int, float]]:
    """Generate clusters of users who each rate half of their cluster's movies.

    IDs are randomized so that they do not correlate with cluster membership.
    """
    rng = random.Random(n_clusters)
    users, movies = (
        rng.sample(range(2, 10**6), n_clusters * n) for n in (n_members, n_movies)
    )
    return [
        (user, movie, float(rng.randint(1, 5)))
        for i, user in enumerate(users)
        for movie in rng.sample(movies[i % n_clusters :: n_clusters], n_movies // 2)
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables with extreme IDs, nulls, duplicates, identical users, and hot user and movie keys."""
    rng = random.Random(seed)
    users = [-(2**63), -5, 0, *range(1, 40), 2**40, 2**63 - 1]
    movies = [-(2**63), -3, 0, *range(1, 25), 2**53 + 1, 2**63 - 1]
    rating_values = [1.0, 2.0, 3.0, 4.0, 5.0] * 6 + [
        2.5,
        4.5,
        0.0,
        0.0,
        None,
        NAN,
        0.5,
        7.0,
        float("inf"),
    ]

    def sample_user() -> int | None:
        return rng.choice([*users, None, 1, 1, 1, 1])

    def sample_movie() -> int | None:
        return rng.choice([*movies, None, 1, 1, 1])

    def generate_rating_log(n_rows: int) -> list[tuple]:
        timestamps = [None, *(day(40 * i) for i in range(-6, 9))]
        rows = [
            (
                sample_user(),
                sample_movie(),
                rng.choice(rating_values),
                rng.choice(timestamps),
            )
            for _ in range(n_rows)
        ]
        return rows + rng.sample(rows, n_rows // 10)

    identical_user_rows = [
        (user, movie, 1.0 + 4 * (movie % 2), day(5))
        for user in range(100, 136)
        for movie in (1, 2, 3)
    ]
    zero_variance_rows = [(200, movie, 3.3, day(9)) for movie in (1, 2, 3)] + [
        (201, 1, 5.0, None),
        (202, 900, 1.0, day(1)),
    ]
    cold_start_rows = [
        (999, 1, 4.0, day(3)),
        (1, 999, 2.0, day(3)),
        (999, 999, 5.0, None),
        (135, 4, 4.0, day(2)),
    ]
    events = [
        (
            i,
            sample_user() if i % 3 else 500,
            sample_movie(),
            rng.choice(rating_values + [0.0] * 6),
            day(40 * (i % 11)),
            day(365 + i % 5),
        )
        for i in range(120)
    ] + [(900, 202, 900, 0.0, day(1), day(366))]
    requests = [
        (
            i // 9,
            rng.choice([users[i // 9], sample_user(), 999]),
            sample_movie(),
            day(370),
        )
        for i in range(200)
    ]
    sheets = [
        (rng.randint(1, 8), sample_movie(), rng.choice(rating_values + [0.0] * 40))
        for _ in range(220)
    ]
    sheets += [
        (20, 1, 0.0),
        (20, 999, 0.0),
        (21, 1, 4.0),
        (21, 2, 4.0),
        (21, 3, 0.0),
        (22, None, 3.0),
    ]
    sheets += [
        (100, 1, 5.0),
        (100, 2, 1.0),
        (100, 3, 5.0),
        *((100, unrated_movie, 0.0) for unrated_movie in range(4, 15)),
    ]
    titles = [None, "", " padded ", 'Say "when", please', "Ame\u0301lie", "映画"]
    return {
        "ratings": generate_rating_log(520) + identical_user_rows + zero_variance_rows,
        "holdout_ratings": generate_rating_log(160) + cold_start_rows,
        "movies": [
            (movie, rng.choice(titles)) for movie in [*movies[:12], *movies[15:], 800]
        ],
        "rating_events": events + rng.sample(events, 20),
        "score_requests": requests + requests[:15],
        "newcomer_sheets": sheets,
        "rating_lines": _rating_lines(rng, "tab", "\t"),
        "export_lines": _rating_lines(rng, "export", "::"),
        "profile_lines": _profile_lines(rng),
        "file_manifest": [
            ("tab/train", 3),
            ("tab/test", None),
            ("tab/lost", 9),
            ("TAB/train", 0),
            ("sheet", 41),
        ],
    }


def _rating_lines(rng: random.Random, source_dir: str, separator: str) -> list[tuple]:
    valid_lines = [
        f"{rng.randint(1, 40)}|{rng.randint(1, 25)}|{rng.randint(1, 5)}|0"
        for _ in range(450)
    ]
    edge_case_lines = [
        *(
            "",
            "user|movie|rating",
            "1|2",
            "1|2|",
            "|2|3",
            "1||3",
            "1,2,3",
            "1|2|3,5",
            "1|2|NaN",
            "1|2|0",
            "1|2|10",
        ),
        *(
            " 1 | 2 |\x01 4.00 \r",
            "+007|-3|+2.5",
            "1|2|4\xa0",
            "\ufeff1|2|3",
            "\uff11|2|3",
            "1|2|3.",
            "1|2|.5",
        ),
        *(
            "1|2|3e0",
            "1|2|3d",
            "1.0|2|3",
            "1|2|-1",
            "1|2|3\x7f",
            "1|2|3\u2028",
            "1|2|3|" + "x" * 3000,
            "1|:2|3",
        ),
        *(
            "9" * 18 + "|2|3",
            "9" * 19 + "|2|3",
            "1|2|" + "9" * 400,
            "1|2|" + "0" * 400 + "3",
        ),
    ]
    lines = [
        None,
        *(line.replace("|", separator) for line in valid_lines + edge_case_lines),
    ]
    rng.shuffle(lines)
    splits = rng.choices(["train", "test", "spare"], [15, 4, 1], k=len(lines))
    return [
        (3 * i - 50, f"{source_dir}/{splits[i]}", splits[i], line)
        for i, line in enumerate(lines)
    ]


def _profile_lines(rng: random.Random) -> list[tuple]:
    valid_lines = [
        f"{movie},Film {movie},{rng.choice([0, 0, 1, 3, 4, 5])}"
        for movie in range(1, 26)
    ]
    edge_case_lines = [
        *(
            None,
            "",
            "movie,title,rating",
            "30,a,b,0",
            '31,"a, ""b""",0',
            "32,,0",
            '33,",0',
            '34,"",4',
            "35,x,",
        ),
        *(
            "36,x,0.5",
            "37,x,-0",
            ' 38 , " inner " , 0 \r',
            "39,0",
            '40,"a","b",0',
            "2,Again,0",
            "41,a\u2028b\r c,0",
        ),
    ]
    return [(i, "sheet", line) for i, line in enumerate(valid_lines + edge_case_lines)]


def create_ratings_df(spark: SparkSession, ratings: Iterable[tuple]) -> DataFrame:
    return create_literal_table(
        spark, ratings, "user_id bigint, movie_id bigint, rating double"
    )


def build_rating_matrix(spark: SparkSession, ratings: Iterable[tuple]) -> RatingMatrix:
    return RatingMatrix.build(create_ratings_df(spark, ratings), latest_by=None)
