"""Tests that BPE encoding matches tiktoken and that decoding restores the original text."""

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemate.llm import bpe
from tastemate.llm.bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    RankQueue,
    decode_tokens,
    encode_and_decode,
    encode_texts,
)
from tastemate.llm.queries import load_default_ranks
from tastemate.sources.tables import create_literal_table
from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_CHARS = "  \n\t\x00\x1c\x85\xa0\u2003\u3000'stlrevA1²é—あ中😀!"


@pytest.fixture(scope="module")
def ranks(spark):
    return load_default_ranks(spark)


def build_tiktoken_encoder(ranks: dict[bytes, int]):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def encode_with_codec(codec: ByteBpe, texts: list[str]) -> list[list[int]]:
    return [
        np.frombuffer(ids, "<u4").tolist()
        for ids in codec.encode(pa.array(texts)).to_pylist()
    ]


def test_queue_orders_by_rank_then_position():
    queue, popped = RankQueue(50_000), []
    for entry in [(300, 9), (49_999, 0), (300, 2), (255, 7), (300, 5)]:
        queue.push(*entry)
    for entry in queue.drain():
        popped.append(entry)
        if entry == (300, 2):
            queue.push(0, 8)
            queue.push(300, 7)
    assert popped == [
        (255, 7),
        (300, 2),
        (0, 8),
        (300, 5),
        (300, 7),
        (300, 9),
        (49_999, 0),
    ]


def test_token_ids_match_tiktoken(ranks):
    codec = ByteBpe(ranks)
    reference_encode = build_tiktoken_encoder(ranks)

    @settings(max_examples=400, deadline=None, database=None)
    @given(st.lists(st.text(EDGE_CASE_CHARS, max_size=40), min_size=1, max_size=4))
    def check(texts):
        assert encode_with_codec(codec, texts) == [
            reference_encode(text) for text in texts
        ]

    check()


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.text("ab", max_size=60),
)
def test_handles_merges_that_create_lower_rank_pairs(tokens, text):
    ranks = {
        token: rank
        for rank, token in enumerate(
            [bytes([b]) for b in range(256)] + [t.encode() for t in tokens]
        )
    }
    assert encode_with_codec(ByteBpe(ranks), [text]) == [
        build_tiktoken_encoder(ranks)(text)
    ]


def test_cache_eviction_preserves_token_ids(ranks, monkeypatch):
    monkeypatch.setattr(bpe, "_MEMORY_BYTES", 2000)
    codec = ByteBpe(ranks)
    reference_encode = build_tiktoken_encoder(ranks)
    for text in [generate_text(seed % 3, 60) for seed in range(7)] + [
        "x" * 5000,
        generate_text(0, 60),
    ]:
        assert encode_with_codec(codec, [text]) == [reference_encode(text)]
        assert codec._memory.nbytes <= 2000


def test_handles_edge_case_rows(spark, ranks):
    texts = [
        None,
        "",
        "It's <|endoftext|>  done\n\n",
        "a" * 30_001,
        generate_text(0, 4000).replace(" ", ""),
        generate_text(1, 50_000),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (None, "twice"), (None, "twice")]),
        "token_ids",
    )
    reference_encode = build_tiktoken_encoder(ranks)
    one_step_rows = collect_and_check_passthrough(encode_and_decode(docs, ranks))
    two_step_rows = collect_and_check_passthrough(
        decode_tokens(encode_texts(docs, ranks), ranks)
    )
    assert len(one_step_rows) == len(two_step_rows) == 8
    for row in one_step_rows + two_step_rows:
        assert row["token_ids"] == reference_encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()
    assert all(
        row["packed_ids"] == np.array(row["token_ids"], "<u4").tobytes()
        for row in one_step_rows
    )
    assert encode_and_decode(documents(spark, []), ranks).count() == 0


def test_unknown_ids_decode_to_null(spark, ranks):
    df = create_literal_table(
        spark,
        [([64, 65],), (None,), ([64, None],), ([-1],), ([10**6],), ([],)],
        "token_ids array<int>",
    )
    assert [row.decoded for row in decode_tokens(df.coalesce(1), ranks).collect()] == [
        b"ab",
        *[None] * 4,
        b"",
    ]


def test_rejects_incomplete_vocabulary(spark):
    with pytest.raises(ValueError, match="every single byte"):
        encode_texts(documents(spark, []), {b"a": 0})
