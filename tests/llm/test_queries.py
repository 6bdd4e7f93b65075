"""Check the built-in corpus queries against brute-force SQL and plain Python reference implementations."""

import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pytest

from tastemate.llm import queries, queries_sql
from tests.compare import assert_tables_equal
from tests.llm.test_bpe import build_tiktoken_encoder

QUERY_SQL_PAIRS = [
    (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
    (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
    (queries.host_quality, queries_sql.QUALITY_MEASURES),
    (queries.license_report, queries_sql.LICENSE_NAMES),
    (queries.phrase_collocations, queries_sql.PHRASE_COLLOCATIONS),
]


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_sql(spark, medium_dir, query, sql):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.sql(
                f"CREATE VIEW {table_name} AS FROM '{medium_dir}/{table_name}.parquet'"
            )
        expected = conn.sql(sql).to_arrow_table()
    assert_tables_equal(
        query(spark, medium_dir).select(*expected.column_names), expected
    )


@pytest.fixture(scope="module")
def texts(spark, small_dir) -> dict[int, bytes]:
    return {
        row.doc_id: row.text.encode()
        for row in queries.read_corpus_table(spark, small_dir).collect()
    }


def test_token_checksums(spark, small_dir, texts):
    encode = build_tiktoken_encoder(queries.load_default_ranks(spark))
    expected = []
    for doc_id, text in sorted(texts.items()):
        token_ids = np.array(encode(text.decode()), "<u4")
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(token_ids.tobytes()).hexdigest(),
                sha256(text).hexdigest(),
            )
        )
    assert sorted(queries.bpe_round_trip(spark, small_dir).collect()) == expected


def test_shard_sizes(spark, small_dir, texts):
    rows = queries.balanced_shards(spark, small_dir).collect()
    expected = {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
    shard_sizes = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(shard_sizes) == 8 and np.ptp(shard_sizes) < 0.02 * shard_sizes.mean()
