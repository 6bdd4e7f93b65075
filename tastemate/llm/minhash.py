"""Near-duplicate document detection using one-permutation MinHash with optimal densification.

Each shingle is hashed once. The hash selects a bin, and each bin keeps its minimum hash (Li, Owen and Zhang, 2012). An
empty bin copies the first non-empty bin in its own fixed probe sequence (Shrivastava, 2017). Bands of bins are hashed
to LSH buckets, each bucket yields a star graph of candidate edges, and candidates are verified on their full shingle
sets. :mod:`tastemate.llm.linking` then finds the links that the star graphs missed.

Exact duplicates are collapsed first, so any number of identical texts is processed as a single text.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    isnull,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tastemate.llm import arrays
from tastemate.llm.bloom import bloom_filter
from tastemate.llm.documents import (
    WORD_PATTERN,
    digest,
    packed,
    make_text_udf,
    unpack_columns,
    text_or_empty,
)
from tastemate.llm.linking import TILE_MEMBERS, connect_buckets
from tastemate.operators.frames import alias_columns
from tastemate.operators.skew import find_hot_keys_from_counts, salted_join
from tastemate.sources.scratch import materialize, materialize_with_count, staged_work

_PARITY_BITS = 1024


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts are split into words on ASCII whitespace, with A-Z lower-cased. A text's shingle set holds the 64-bit hashes
    of its distinct n-grams of ``shingle_words`` words. A shorter text has one shingle; a text without words has none.

    Attributes:
        shingle_words: Number of words per shingle.
        min_percent: Minimum Jaccard similarity of two shingle sets, in percent, for their texts to be linked.
        bands: Number of LSH bands. A text is assigned to one bucket per band.
        band_bins: Number of bins that must agree for two texts to share a bucket. With the defaults, the probability
            of sharing no bucket is 3 in a million at exactly 80% similarity, and 2 in a billion at 85%.
        tile_members: See :func:`tastemate.llm.linking.connect_buckets`.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 42
    band_bins: int = 6
    tile_members: int = TILE_MEMBERS

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        word_hashes, word_counts = arrays.hash_words(arrays.texts_to_bytes(texts))
        # Zero-pad each text to terminate its trailing shingles and to complete the single shingle of a short text.
        offsets = arrays.counts_to_offsets(word_counts + self.shingle_words - 1)
        padded = np.zeros(offsets[-1] + self.shingle_words, np.uint64)
        padded[arrays.concat_ranges(offsets[:-1], word_counts)] = word_hashes
        shingles = np.zeros(offsets[-1], np.uint64)
        for position in range(self.shingle_words):
            shingles = arrays.splitmix64(
                shingles + padded[position : position + len(shingles)]
            )
        sizes = np.maximum(
            word_counts - self.shingle_words + 1, np.minimum(word_counts, 1)
        )
        sorted_shingles = (
            np.sort(shingles[start : start + size])
            for start, size in zip(offsets, sizes)
        )
        return [values[arrays.find_run_starts(values)] for values in sorted_shingles]

    @cached_property
    def _probe_steps(self) -> np.ndarray:
        """Densification lookup table, where ``[source, bin]`` holds ``step * n_bins + source``.

        ``step`` is the position of the source bin in the probe sequence of ``bin``.
        """
        n_bins = self.bands * self.band_bins
        sort_keys = arrays.splitmix64(np.arange(n_bins**2, dtype=np.uint64)).reshape(
            n_bins, n_bins
        )
        np.fill_diagonal(sort_keys, 0)
        steps = sort_keys.argsort(axis=0).argsort(axis=0)
        return (steps * n_bins + np.arange(n_bins)[:, None]).astype(
            np.min_scalar_type(n_bins**2)
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the densified MinHash signature of a sorted, non-empty shingle set."""
        n_bins = len(self._probe_steps)
        bins = ((shingles >> 32) * n_bins >> 32).view(np.int64)
        bin_starts = arrays.find_run_starts(bins)
        min_hashes = np.zeros(n_bins, np.uint64)
        min_hashes[bins[bin_starts]] = shingles[bin_starts]
        return min_hashes[self._probe_steps[bins[bin_starts]].min(axis=0) % n_bins]

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count and its LSH bucket in each band. An empty set gets no buckets."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        signatures = np.array(
            [self.signature(shingles) for shingles in sets if len(shingles)], np.uint64
        )
        buckets = np.tile(np.arange(self.bands, dtype=np.uint64), len(signatures))
        for values in signatures.reshape(-1, self.band_bins).T:
            buckets = arrays.splitmix64(buckets + values)
        buckets = arrays.list_array(self.bands * (sizes > 0), buckets.view(np.int64))
        return arrays.struct_array(n_shingles=sizes, buckets=buckets)

    def full_sets(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set and parity sketch.

        The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.
        """
        sets = [shingles.view(np.int64) for shingles in self.shingle_sets(texts)]
        parities = [
            np.packbits(
                np.bincount(shingles % _PARITY_BITS, minlength=_PARITY_BITS) & 1
            )
            for shingles in sets
        ]
        content = arrays.list_array(
            [len(shingles) for shingles in sets], np.concatenate(sets)
        )
        return arrays.struct_array(
            content=content, bits=arrays.binary_array(np.array(parities))
        )

    def slack(self, size: Column) -> Column:
        """Return a set's share of the maximum symmetric difference of two matching sets, plus a rounding margin."""
        return size * ((100 - self.min_percent) / (100 + self.min_percent)) + 0.001

    def matches(self, left_sets: np.ndarray, right_sets: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the shingle set pairs that meet the Jaccard similarity threshold."""
        return np.fromiter(map(self._is_similar, left_sets, right_sets), bool)

    def _is_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        n_union = len(
            arrays.find_run_starts(
                np.sort(np.concatenate([left, right]), kind="stable")
            )
        )
        return 100 * (len(left) + len(right) - n_union) >= self.min_percent * n_union


def near_duplicate_groups(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the component's lowest ``doc_id``) and ``kept`` (the row has that id).

    A text that is null or has no words is never linked, even to its exact duplicates. Duplicate rows get the same
    result, so both may be ``kept``. A null id sorts last: the row takes the ``component_id`` of the other members, or
    null if there are none, and only then is it ``kept``. Rows that share an id are each evaluated on their own text.

    Texts are never truncated, and empty input returns no rows. Other columns pass through unchanged, including nulls,
    unless an output column of the same name overwrites them.
    """
    texts = _group_distinct_texts(docs, config)
    df = packed(docs, digest=digest(text_or_empty()), id=col("doc_id"))
    df = salted_join(
        df,
        texts,
        "digest",
        hot=find_hot_keys_from_counts(texts, "digest", "n_copies"),
        salt_by=["id"],
    )
    component_id = when(col("n_shingles") > 0, col("keeper.id")).otherwise(col("id"))
    is_canonical = component_id.eqNullSafe(col("id"))
    return unpack_columns(
        df, n_shingles=col("n_shingles"), component_id=component_id, kept=is_canonical
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the lowest id (nulls last), with ties broken by lowest digest.

    Texts that are null or have no words belong to no group and are kept. Rows with the same id and text are
    deduplicated to an arbitrary one.
    """
    canonical = _group_distinct_texts(docs, config).filter("digest = keeper.digest")
    canonical = canonical.selectExpr(
        "struct(keeper.id, digest) AS identity", "true AS is_keeper"
    )
    dedup_key = struct(*alias_columns(id=col("doc_id"), digest=digest(text_or_empty())))
    df = packed(
        docs, identity=dedup_key, has_words=text_or_empty().rlike(WORD_PATTERN)
    ).dropDuplicates(["identity"])
    return unpack_columns(
        df.join(canonical, "identity", "left").filter("is_keeper OR NOT has_words")
    )


def _group_distinct_texts(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Materialize ``digest, n_copies, n_shingles, keeper`` per distinct text. ``keeper`` is its group's canonical row."""
    docs = docs.select(
        *alias_columns(
            id=col("doc_id"), digest=digest(text_or_empty()), text=text_or_empty()
        )
    )
    with staged_work(docs.sparkSession) as retain:
        texts = materialize(_compute_text_sketches(docs, config))
        members = materialize(_find_candidate_buckets(texts))
        items = _build_candidate_shingle_sets(
            docs, texts.join(members, "node", "semi"), config
        )
        labels = connect_buckets(members, items, config.matches, config.tile_members)

        texts = texts.withColumn(
            "first_row", struct(isnull("id").alias("anonymous"), "id", "digest")
        )
        canonical = (
            labels.join(texts, "node")
            .groupBy("component")
            .agg(F.min("first_row").alias("keeper"))
        )
        texts = texts.join(
            salted_join(labels, materialize(canonical), "component"), "node", "left"
        )
        canonical_col = coalesce("keeper", "first_row").alias("keeper")
        return retain(
            materialize(texts.select("digest", "n_copies", "n_shingles", canonical_col))
        )


def _compute_text_sketches(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return one sketch per distinct text. Sketches are computed map-side to avoid shuffling the texts."""
    sketch_udf = make_text_udf(
        config.sketch, "n_shingles bigint, buckets array<bigint>"
    )
    sketches = docs.select("digest", "id", sketch_udf("text").alias("sketch")).groupBy(
        "digest"
    )
    texts = sketches.agg(
        *alias_columns(id=F.min("id"), n_copies=count("*"), sketch=first("sketch"))
    )
    return texts.select(
        monotonically_increasing_id().alias("node"),
        "digest",
        "id",
        "n_copies",
        "sketch.*",
    )


def _find_candidate_buckets(texts: DataFrame) -> DataFrame:
    """Return ``bucket, node, centre`` for buckets with more than one text. The centre is the lowest node id."""
    members = texts.select("node", explode("buckets").alias("bucket"))
    buckets = (
        members.groupBy("bucket")
        .agg(*alias_columns(centre=F.min("node"), size=count("*")))
        .filter("size > 1")
    )
    buckets = materialize(buckets)
    return salted_join(
        members,
        buckets.drop("size"),
        "bucket",
        hot=find_hot_keys_from_counts(buckets, "bucket", "size"),
    )


def _build_candidate_shingle_sets(
    docs: DataFrame, candidates: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Materialize the candidates' full shingle sets. A Bloom filter drops nearly all other texts before the shuffle."""
    candidates, n_candidates = materialize_with_count(
        candidates.select("digest", "node")
    )
    shingle_set_udf = make_text_udf(
        config.full_sets, "content array<bigint>, bits binary"
    )
    with bloom_filter(
        candidates.select(xxhash64("digest")), n_candidates
    ) as candidate_filter:
        texts = docs.select("digest", "text").filter(
            candidate_filter.may_hold(xxhash64("digest"))
        )
        texts = texts.dropDuplicates(["digest"]).join(candidates, "digest")
        sets = texts.select("node", shingle_set_udf("text").alias("full")).select(
            "node", "full.*"
        )
        return materialize(sets.withColumn("slack", config.slack(F.size("content"))))
