"""Exact and fuzzy line-level deduplication across a corpus.

Lines are normalised and exact duplicates are merged. Candidate pairs come from joining the distinct lines on sampled
seeds (:mod:`tastemate.llm.line_seeds`). Bit sketches filter out pairs that only share a phrase, and the rest are
verified by edit similarity. Only the first occurrence in each connected component is kept.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    first,
    inline,
    isnull,
    least,
    lit,
    octet_length,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tastemate.llm import arrays, line_seeds
from tastemate.llm.documents import (
    SLICE_BYTES,
    bind,
    with_hash_join_hint,
    packed,
    make_text_udf,
    unpack_columns,
    text_or_empty,
)
from tastemate.llm.edit_distance import may_be_similar, meets_edit_similarity
from tastemate.llm.line_buckets import build_line_buckets, find_shared_seeds
from tastemate.llm.line_seeds import folding_table, normalise_lines
from tastemate.llm.linking import TILE_MEMBERS, connect_buckets
from tastemate.operators.frames import alias_columns, total
from tastemate.operators.skew import find_hot_keys_from_counts, salted_join
from tastemate.sources.scratch import (
    materialize,
    drop_scratch_tables,
    staged_work,
    replace_materialized,
)

_FINGERPRINTS_TYPE = "array<struct<line_no: int, digest: binary, node: bigint, bits: binary, slack: float>>"

# Verification is fastest on thousands of lines at a time, so tiles are batched to about this many members.
_MEMBERS_PER_BATCH = 4096


@dataclass(frozen=True)
class FuzzyLineConfig:
    """Fuzzy matching settings. Lines match if they share a sampled seed, have close sketches and are similar enough.

    All three conditions depend only on the two lines, not on the rest of the corpus. Normalisation keeps a line's runs
    of letters, marks and digits, lowercases them and joins them with single spaces.

    With the defaults, the first two conditions have close to 100% recall on pairs at 80% similarity in which words
    were replaced, inserted or deleted, and 95% when every fifth character is replaced. Recall is lower when single
    characters are inserted and deleted throughout a line: 98% at one edit per ten characters, about 50% at one per five.

    Attributes:
        min_percent: Minimum edit similarity, ``1 - distance / longer length``, of matching normalised lines, in
            percent. Below 80, also raise ``n_seeds`` and lower ``min_correlation``.
        n_seeds: Approximate number of seeds per line to use as join keys.
        min_correlation: Minimum bit correlation for two sketches to count as close.
        tile_members: See :func:`tastemate.llm.linking.connect_buckets`.
    """

    min_percent: int = 80
    n_seeds: int = 36
    min_correlation: float = 0.2
    tile_members: int = 4 * TILE_MEMBERS

    def fingerprints(self, fold_table: np.ndarray, texts: pa.Array) -> pa.Array:
        """For each text, return ``line_no, digest, node, bits, slack`` of every non-empty normalised line."""
        texts = arrays.decode_utf8(texts)
        offsets = arrays.counts_to_offsets([text.count("\n") + 1 for text in texts])
        lines = normalise_lines(fold_table, "\n".join(texts))
        non_empty_idx = np.flatnonzero([bool(line) for line in lines])
        lines, counts = [line for line in lines if line], np.diff(
            non_empty_idx.searchsorted(offsets)
        )
        (digests, nodes), (bits, slack) = _hash_lines(lines), line_seeds.sketches(
            lines, self.min_correlation
        )
        line_fingerprints = arrays.struct_array(
            line_no=(non_empty_idx - np.repeat(offsets[:-1], counts)).astype(np.int32),
            digest=arrays.binary_array(digests),
            node=nodes,
            bits=arrays.binary_array(bits),
            slack=slack,
        )
        return arrays.list_array(counts, line_fingerprints)

    def seeds(
        self, fold_table: np.ndarray, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sampled seeds of the distinct lines in ``texts``, each with its line's length and node ID."""
        lines = [
            line
            for line in dict.fromkeys(
                normalise_lines(fold_table, "\n".join(arrays.decode_utf8(texts)))
            )
            if line
        ]
        seeds, line_no = line_seeds.seeds(lines, self.n_seeds, self.min_percent)
        return (
            seeds,
            np.array([len(line) for line in lines])[line_no],
            _hash_lines(lines)[1][line_no],
        )

    def matches(self, left_lines: np.ndarray, right_lines: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the pairs of normalised lines that match."""
        is_match = meets_edit_similarity(left_lines, right_lines, self.min_percent)
        similar_idx = np.flatnonzero(is_match)
        for start, stop in arrays.chunk_by_size(
            [len(line) for line in left_lines[similar_idx]], SLICE_BYTES
        ):
            chunk_idx = similar_idx[start:stop]
            is_match[chunk_idx] = self._are_proposed(
                left_lines[chunk_idx].tolist(), right_lines[chunk_idx].tolist()
            )
        return is_match

    def _are_proposed(self, *sides: list[str]) -> np.ndarray:
        """Recheck the seed and sketch conditions, since merging buckets adds corpus-dependent pairs that must not match."""
        (left_bits, left_slack), (right_bits, right_slack) = (
            line_seeds.sketches(side, self.min_correlation) for side in sides
        )
        (left_seeds, left_pair_idx), (right_seeds, right_pair_idx) = (
            line_seeds.seeds(side, self.n_seeds, self.min_percent) for side in sides
        )
        is_shared = pd.Index(left_seeds.view(np.int64) + left_pair_idx).isin(
            right_seeds.view(np.int64) + right_pair_idx
        )
        is_close = (
            np.bitwise_count(left_bits ^ right_bits).sum(axis=1)
            <= left_slack + right_slack
        )
        return is_close & (
            np.bincount(left_pair_idx[is_shared], minlength=len(is_close)) > 0
        )


def dedup_lines(
    docs: DataFrame, config: FuzzyLineConfig = FuzzyLineConfig()
) -> DataFrame:
    """Remove duplicate lines from ``text``, and add ``n_lines`` (original count) and ``removed_lines`` (zero-based).

    Lines are split on line feeds. Each duplicate group keeps the occurrence with the lowest ``doc_id`` (nulls last),
    then the lowest line number; a hash of the text breaks ties between rows with the same ID. Rows with the same ID and
    text count as one document and get the same result. Lines without a letter or digit are always kept. A null text
    stays null and has no lines. If all lines of a document are removed, its text becomes an empty string.

    Texts are never truncated, and empty input gives empty output. Other columns pass through unchanged, including
    nulls, unless an output column of the same name overwrites them.
    """
    doc_key = struct(
        *alias_columns(
            anonymous=isnull("doc_id"), id=col("doc_id"), hash=xxhash64(text_or_empty())
        )
    )
    removals = _find_lines_to_remove(
        docs.select(*alias_columns(owner=doc_key, text=text_or_empty())), config
    )
    with_removals = packed(docs, owner=doc_key).join(
        with_hash_join_hint(removals), "owner", "left"
    )
    text = col("doc.text").cast("string")
    removed = col("removed")

    def join_remaining_lines(lines: Column) -> Column:
        remaining_idx = array_except(sequence(lit(0), size(lines) - 1), removed)
        return array_join(transform(remaining_idx, lambda i: lines[i]), "\n")

    return unpack_columns(
        with_removals.withColumn("lines", split(text, "\n")),
        text=when(removed.isNull(), text).otherwise(
            bind(col("lines"), join_remaining_lines)
        ),
        n_lines=zeroifnull(array_size("lines")),
        removed_lines=coalesce(removed, array()),
    )


def _hash_lines(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's 128-bit digest for exact matching, and 63 bits of it as its node ID in the similarity graph."""
    digests = np.frombuffer(
        b"".join(xxhash.xxh3_128_digest(line.encode()) for line in lines), "<u8"
    ).reshape(-1, 2)
    return digests, (digests[:, 0] >> 1).view(np.int64)


def _find_lines_to_remove(docs: DataFrame, config: FuzzyLineConfig) -> DataFrame:
    """Return a materialized table ``owner, removed`` with the line numbers to remove from each document."""
    fingerprint_udf = make_text_udf(
        partial(config.fingerprints, folding_table()), _FINGERPRINTS_TYPE
    )
    position = struct("owner", "line_no")
    sketch_cols = ["node", "bits", "slack"]
    with staged_work(docs.sparkSession) as retain:
        # The seed shuffle is by far the largest, so finish it before materializing other tables to limit peak disk usage.
        shared_seeds = materialize(_find_shared_line_seeds(docs, config))
        occurrences = materialize(docs.select("owner", inline(fingerprint_udf("text"))))
        agg_exprs = alias_columns(
            first=F.min(position),
            n=count("*"),
            **{name: first(name) for name in sketch_cols}
        )
        lines = materialize(occurrences.groupBy("digest").agg(*agg_exprs))
        occurrences = replace_materialized(occurrences, occurrences.drop(*sketch_cols))
        members = build_line_buckets(shared_seeds, lines)
        drop_scratch_tables(shared_seeds)
        candidates = materialize(
            lines.join(with_hash_join_hint(members.select("node")), "node", "semi")
        )
        candidate_texts = materialize(_with_line_text(candidates, docs))
        prefilter = partial(may_be_similar, min_percent=config.min_percent)
        components = connect_buckets(
            members,
            candidate_texts,
            config.matches,
            config.tile_members,
            _MEMBERS_PER_BATCH,
            prefilter,
        )
        drop_scratch_tables(members, candidate_texts)

        first_occurrences = (
            components.join(candidates, "node")
            .groupBy("component")
            .agg(F.min("first").alias("keeper"))
        )
        near_duplicates = candidates.join(
            salted_join(components, materialize(first_occurrences), "component"), "node"
        )
        duplicates = near_duplicates.select("digest", "keeper").union(
            lines.where("n > 1").select("digest", "first")
        )
        duplicates = with_hash_join_hint(
            materialize(
                duplicates.groupBy("digest").agg(F.min("keeper").alias("keeper"))
            )
        )
        hot_keys = find_hot_keys_from_counts(lines, "digest", "n")
        to_remove = salted_join(occurrences, duplicates, "digest", hot=hot_keys).where(
            position != col("keeper")
        )
        return retain(
            materialize(
                to_remove.groupBy("owner").agg(
                    sort_array(collect_set("line_no")).alias("removed")
                )
            )
        )


def _find_shared_line_seeds(docs: DataFrame, config: FuzzyLineConfig) -> DataFrame:
    """Find shared seeds, estimating the total as ``n_seeds`` per line, or one per character for short lines."""
    n_lines = octet_length("text") - octet_length(replace("text", lit("\n"))) + 1
    n_seeds = docs.agg(
        total(least(n_lines.cast("bigint") * config.n_seeds, octet_length("text")))
    ).first()[0]
    return find_shared_seeds(
        docs, partial(config.seeds, folding_table()), n_seeds, config.min_percent
    )


def _with_line_text(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """Fetch the normalised text of each candidate line from the document in which it first occurs."""
    fold_table = folding_table()

    def normalise_batch(lines: pa.Array) -> pa.Array:
        return pa.array(
            normalise_lines(fold_table, "\n".join(arrays.decode_utf8(lines)))
        )

    def extract_candidate_lines(lines: Column) -> Column:
        return transform(
            "wanted", lambda entry: entry.withField("line", lines[entry.line_no])
        )

    entries = collect_list(struct("node", "bits", "slack", "first.line_no")).alias(
        "wanted"
    )
    source_docs = docs.join(
        with_hash_join_hint(
            materialize(candidates.groupBy("first.owner").agg(entries))
        ),
        "owner",
    )
    lines = source_docs.select(
        inline(bind(split("text", "\n"), extract_candidate_lines))
    ).dropDuplicates(["node"])
    content = make_text_udf(normalise_batch, "string")("line")
    return lines.select("node", "bits", "slack", content.alias("content"))
