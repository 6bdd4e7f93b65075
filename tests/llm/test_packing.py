"""Tests that sequence packing preserves all tokens, follows harmonic bin packing and adds little padding."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tastemate.llm import queries, tokens
from tastemate.llm.packing import assemble_sequences, assign_sequences, chunk_documents
from tastemate.llm.tokens import ID, WordEncoder, read_tokenizer, tokenize_texts
from tastemate.sources.tables import create_literal_table
from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [*" \n\t\x00\x1c\x85\xa0 ́'stAΣİ1²é中😀!", "<|endoftext|>"]


@pytest.fixture(scope="module")
def definition(spark):
    return read_tokenizer(
        spark, f"{os.environ['TOKENIZER_DIR']}/{queries.WORD_TOKENIZER_FILE}"
    )


def build_reference_encoder(tokenizer_json: str):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack(ids: bytes) -> list[int]:
    return np.frombuffer(ids, ID).tolist()


def create_sequential_token_documents(spark, lengths: list[int]):
    """Create documents with consecutive token IDs starting at ``doc_id * 10**6``."""
    rows = [
        (doc_id, (10**6 * doc_id + np.arange(length)).astype(ID).tobytes())
        for doc_id, length in enumerate(lengths)
    ]
    return create_literal_table(spark, rows, "doc_id bigint, packed_ids binary")


def validate_and_get_sequence_lengths(chunks: list, capacity: int) -> list[list[int]]:
    """Return chunk lengths per sequence, asserting that IDs and offsets are contiguous and capacity is not exceeded."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sum(sequences[chunk["sequence_id"]])
        sequences[chunk["sequence_id"]].append(chunk["length"])
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(sum, sequences.values())) <= capacity
    return list(sequences.values())


def test_word_encoder_matches_reference_tokenizer(definition, monkeypatch):
    monkeypatch.setattr(tokens, "_KNOWN_WORDS", 50)
    encoder = WordEncoder(definition)
    reference_encode = build_reference_encoder(definition)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        assert list(map(unpack, encoder.encode(pa.array(texts)).to_pylist())) == list(
            map(reference_encode, texts)
        )

    assert_matches_reference()


def test_whitespace_preserving_tokenizer_encodes_full_text(spark):
    tokenizer_json = read_tokenizer(
        spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    text = "Two  words\n"
    row = tokenize_texts(documents(spark, [(0, text)]), tokenizer_json, 50256).first()
    assert unpack(row.packed_ids) == [
        *build_reference_encoder(tokenizer_json)(text),
        50256,
    ]


def test_unsplit_documents_match_sequential_harmonic_packing(spark):
    lengths = random.Random(0).choices(range(1, 101), k=900)
    capacity = 100
    open_bins, full_bins = defaultdict(list), []
    for doc_id, length in enumerate(lengths):
        open_bins[capacity // length].append(doc_id)
        if len(open_bins[capacity // length]) == capacity // length:
            full_bins.append(open_bins.pop(capacity // length))

    chunks = assign_sequences(
        chunk_documents(
            create_sequential_token_documents(spark, lengths), capacity, 1.0
        ),
        capacity,
    ).collect()
    doc_ids_by_sequence = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        doc_ids_by_sequence[chunk.sequence_id].append(chunk.doc_id)
    assert len(chunks) == len(lengths)
    assert sorted(
        doc_ids_by_sequence[sequence_id] for sequence_id in range(len(full_bins))
    ) == sorted(full_bins)
    assert len(validate_and_get_sequence_lengths(chunks, capacity)) < len(
        full_bins
    ) + len(open_bins)


def test_packing_round_trips_documents_with_low_padding(spark):
    lengths = [*range(1, 2200, 3), 2048, 4096, 30_000]
    docs = create_sequential_token_documents(spark, lengths)
    assigned_df = assign_sequences(chunk_documents(docs), lane_pieces=900)
    restored = defaultdict(dict)
    total_padded_length = 0
    for row in assemble_sequences(assigned_df, pad_id=7).collect():
        ids = unpack(row.packed_ids)
        assert len(ids) == (row.n_tokens if row.n_tokens.bit_count() == 1 else 2048)
        assert set(ids[row.n_tokens :]) <= {7}
        total_padded_length += len(ids)
        for chunk in row.pieces:
            restored[chunk.doc_id][chunk.start] = ids[
                chunk.offset : chunk.offset + chunk.length
            ]
    for doc_id, length in enumerate(lengths):
        assert [i for _, ids in sorted(restored[doc_id].items()) for i in ids] == [
            10**6 * doc_id + i for i in range(length)
        ]
    assert total_padded_length < 1.025 * sum(lengths)

    repartitioned_chunks = assign_sequences(
        chunk_documents(docs.repartition(5)), lane_pieces=900
    ).collect()
    assert sorted(repartitioned_chunks) == sorted(assigned_df.collect())
    validate_and_get_sequence_lengths(repartitioned_chunks, 2048)


def test_query_matches_reference_tokenizer(spark, medium_dir, definition):
    reference_encode = build_reference_encoder(definition)
    ids_by_doc = {
        row.doc_id: [*reference_encode(row.text), 1]
        for row in queries.read_corpus_table(spark, medium_dir).collect()
    }
    chunks = queries.packed_sequences(spark, medium_dir).collect()
    token_counts = Counter()
    for chunk in sorted(chunks):
        expected_ids = np.array(
            ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length], ID
        )
        assert (chunk.start, chunk.doc_tokens) == (
            token_counts[chunk.doc_id],
            len(ids_by_doc[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == zlib.crc32(expected_ids.tobytes())
        token_counts[chunk.doc_id] += chunk.length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert (
        2048 * len(validate_and_get_sequence_lengths(chunks, 2048))
        < 1.02 * token_counts.total()
    )


def test_edge_case_rows(spark, definition):
    rows = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (3, generate_text(0, 60_000)),
        (None, "twice"),
        (None, "twice"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "start", "offset", "packed_ids"
    )
    chunks = collect_and_check_passthrough(
        assign_sequences(
            chunk_documents(tokenize_texts(docs, definition, 1, by_words=True))
        )
    )
    validate_and_get_sequence_lengths(chunks, 2048)
    chunks.sort(
        key=lambda chunk: (chunk["doc_id"] is None, chunk["doc_id"], chunk["start"])
    )
    reference_encode = build_reference_encoder(definition)
    assert unpack(b"".join(chunk["packed_ids"] for chunk in chunks)) == [
        i for _, text in rows for i in [*reference_encode(text), 1]
    ]


def test_null_and_empty_documents_produce_no_sequences(spark):
    docs = create_literal_table(
        spark, [(0, None), (1, b"")], "doc_id bigint, packed_ids binary"
    )
    assert (
        assemble_sequences(assign_sequences(chunk_documents(docs)), pad_id=0).count()
        == 0
    )


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        assign_sequences(
            chunk_documents(create_sequential_token_documents(spark, [9])), capacity=8
        )
