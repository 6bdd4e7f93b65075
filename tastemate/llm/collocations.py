"""Frequent phrase mining and collocation scoring with the SON algorithm (Savasere et al., 1995).

The corpus is hash-partitioned into a few *shards*. A phrase that occurs ``min_count`` times overall must reach a
proportional share of ``min_count`` in at least one shard. Each shard is therefore mined in full at its scaled-down
support threshold, and the union of the results contains every frequent phrase. A final pass counts only these
candidates over the whole corpus, by their exact words.

A shard is the unit of data that the cluster shuffles at a time, not the input of one task: with one shard per task, the
local support would quickly drop to 1 and every phrase would be a candidate. Mining shuffles four bytes per phrase and
no text. Fingerprint collisions can only inflate counts in that pass, so they cause no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    split,
    struct,
    xxhash64,
    zeroifnull,
)

from tastemate.llm import arrays
from tastemate.llm.bloom import BloomFilter, bloom_filter
from tastemate.llm.documents import text_or_empty
from tastemate.llm.ngrams import merge_counts, iter_word_streams
from tastemate.operators.frames import alias_columns, union_frames
from tastemate.operators.ranking import top_per_group
from tastemate.operators.skew import salted_join
from tastemate.session import core_count
from tastemate.sources.scratch import (
    materialize,
    materialize_with_count,
    drop_scratch_tables,
    staged_work,
)

Batches = Iterator[pa.RecordBatch]

UNKNOWN_LANGUAGE = "und"

# A score is the Dice coefficient of a phrase's two parts, in millionths.
SCORE_SCALE = 1_000_000

# Bytes of text per fingerprint bucket. Each bucket is counted by one task, and a byte yields at most two fingerprints.
_BUCKET_TEXT_BYTES = 8 * 1024 * 1024

# Per-task limits: fingerprints and counts buffered before a merge, and distinct phrase totals held before a flush.
_FINGERPRINTS_AT_ONCE = 2_000_000
_COUNTS_AT_ONCE = 500_000
_COUNTS_HELD = 3_000_000

# Bytes of text that a counting task reads for each candidate whose partial count it may have to shuffle.
_TEXT_BYTES_PER_COUNT = 64


@dataclass(frozen=True)
class PhraseMiningConfig:
    """Thresholds and sharding settings for frequent phrase mining.

    Texts have A-Z lower-cased, are split into segments at ``. , ; : ! ?`` and line breaks, and are tokenized on spaces
    and tabs. A phrase is a sequence of consecutive words within one segment. Overlapping occurrences all count.

    Attributes:
        min_count: Minimum number of occurrences of a phrase within one language.
        max_words: Maximum phrase length in words.
        n_shards: More shards lower peak shuffle space but generate more candidates. Does not affect the result.
    """

    min_count: int = 30
    max_words: int = 4
    n_shards: int = 4

    def __post_init__(self) -> None:
        if min(self.min_count, self.max_words, self.n_shards) < 1:
            raise ValueError(
                "The count, the length and the number of shards must all be positive."
            )


def mine_frequent_phrases(
    docs: DataFrame, config: PhraseMiningConfig = PhraseMiningConfig()
) -> DataFrame:
    """Return a materialized ``lang, phrase, count`` table of the frequent words and phrases in ``doc_id, lang, text``.

    The row for the empty phrase holds the total word count of its language. A null language becomes ``und``, and a null
    text is treated as empty. Texts are never truncated, duplicate rows are each counted, and empty input returns no
    rows. Ids may be null or duplicated, and other columns are ignored.
    """
    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    shard = pmod(xxhash64("doc_id"), lit(config.n_shards))
    texts = docs.select(*alias_columns(shard=shard, lang=lang, text=text_or_empty()))
    shard_sizes = dict(
        texts.groupBy("shard").agg(F.sum(octet_length("text") + 1)).collect()
    ) or {0: 1}
    n_bits = 32 + ((max(shard_sizes.values()) - 1) // _BUCKET_TEXT_BYTES).bit_length()

    with staged_work(docs.sparkSession) as keep:
        shard_candidates = []
        for shard_id, size in shard_sizes.items():
            support = -(-config.min_count * size // sum(shard_sizes.values()))
            shard_candidates.append(
                materialize(
                    _find_locally_frequent(
                        texts.filter(f"shard = {shard_id}"), support, n_bits, config
                    )
                )
            )
        candidates, n_candidates = materialize_with_count(
            union_frames(shard_candidates).distinct()
        )
        drop_scratch_tables(*shard_candidates)
        with bloom_filter(candidates, n_candidates) as candidate_filter:
            n_tasks = _choose_num_count_tasks(
                docs.sparkSession, sum(shard_sizes.values()), n_candidates
            )
            counts = _count_candidates(
                texts.coalesce(n_tasks), candidate_filter, n_bits, config
            )
            frequent = counts.filter(
                (col("count") >= config.min_count) | (col("phrase") == "")
            )
            return keep(materialize(frequent))


def score_collocations(phrases: DataFrame, covered_percent: int = 80) -> DataFrame:
    """Score the multi-word phrases in the materialized output of :func:`mine_frequent_phrases`.

    Returns ``lang, phrase, count, left_count, right_count, n_lang_words, score``. The score is the minimum of ``2 *
    count / (left_count + right_count)`` over all split points, in whole millionths; ties go to the first split. A
    phrase is dropped if a longer frequent phrase containing it has at least ``covered_percent`` of its count.
    """
    candidates = phrases.withColumn("words", split("phrase", " ")).filter(
        "size(words) > 1"
    )
    n_words = F.size("words")

    def slice_phrase(start: Column | int, length: Column) -> Column:
        return array_join(F.slice("words", start, length), " ")

    # Counts never increase with length, so it is enough to check covering phrases that are one word longer.
    subphrase = explode(
        array(slice_phrase(1, n_words - 1), slice_phrase(2, n_words - 1))
    ).alias("phrase")
    covering = (
        candidates.filter(n_words > 2)
        .select("lang", subphrase, "count")
        .groupBy("lang", "phrase")
    )
    candidates = candidates.join(
        covering.agg(F.max("count").alias("cover")), ["lang", "phrase"], "left"
    )
    candidates = candidates.filter(
        100 * _to_decimal(zeroifnull("cover"))
        < covered_percent * _to_decimal(col("count"))
    )

    split_pos = col("cut")
    splits = candidates.withColumn("cut", explode(sequence(lit(1), n_words - 1)))
    side_cols = alias_columns(
        left=slice_phrase(1, split_pos).cast("binary"),
        right=slice_phrase(split_pos + 1, n_words).cast("binary"),
    )
    splits = materialize(splits.select("lang", "phrase", "count", "cut", *side_cols))
    for side in ("left", "right"):
        counts = phrases.selectExpr(
            f"binary(phrase) AS {side}", "lang", f"count AS {side}_count"
        )
        splits = salted_join(splits, counts, [side, "lang"], salt_by=["phrase"])
        splits = materialize(splits.drop(side))

    score = call_function(
        "div",
        2 * SCORE_SCALE * _to_decimal(col("count")),
        _to_decimal(splits.left_count) + splits.right_count,
    )
    min_split = F.min(
        struct(score.alias("score"), "cut", "left_count", "right_count")
    ).alias("weakest")
    scored = materialize(
        splits.groupBy(expr("binary(lang) AS lang_key"), "phrase", "count").agg(
            min_split
        )
    )
    lang_totals = phrases.filter("phrase = ''").selectExpr(
        "binary(lang) AS lang_key", "lang", "count AS n_lang_words"
    )
    scored = salted_join(scored, lang_totals, "lang_key", salt_by=["phrase"])
    side_cols = "weakest.left_count", "weakest.right_count"
    return scored.select(
        "lang", "phrase", "count", *side_cols, "n_lang_words", "weakest.score"
    )


def top_collocations(
    docs: DataFrame, n: int, config: PhraseMiningConfig = PhraseMiningConfig()
) -> DataFrame:
    """Return the top ``n`` rows of :func:`score_collocations` per language, materialized, with a 1-based ``rank``.

    Rows are ranked by score and then count, both descending, and then by the UTF-8 bytes of the phrase.
    """
    with staged_work(docs.sparkSession) as keep:
        scored = materialize(score_collocations(mine_frequent_phrases(docs, config)))
        top_n = top_per_group(
            scored, ["lang"], [desc("score"), desc("count"), "phrase"], n
        )
        return keep(
            materialize(top_n.selectExpr(*scored.columns, "bigint(place) AS rank"))
        )


def _to_decimal(count: Column) -> Column:
    """Cast a count to decimal so that products can exceed 64 bits without overflow."""
    return count.cast("decimal(20, 0)")


def _to_fingerprints(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Truncate hashes to fingerprints: a bucket id followed by 32 bits that identify the phrase within the bucket."""
    return (hashes >> np.uint64(64 - n_bits)).view(np.int64)


def _find_locally_frequent(
    shard: DataFrame, support: int, n_bits: int, config: PhraseMiningConfig
) -> DataFrame:
    """Return the ``fingerprint`` of every phrase that occurs at least ``support`` times in a shard."""

    def bucket_fingerprints(batches: Batches) -> Batches:
        hash_chunks = (
            hashes
            for words in iter_word_streams(batches)
            for _, _, hashes in words.fingerprints(config.max_words)
        )
        for hashes in arrays.coalesce_parts(
            hash_chunks, _FINGERPRINTS_AT_ONCE, np.concatenate
        ):
            fingerprints = _to_fingerprints(hashes, n_bits)
            fingerprints.sort()
            # Cap occurrences at the support threshold: more add no information and would skew the bucket.
            fingerprints = np.append(
                fingerprints[:support],
                fingerprints[support:][
                    fingerprints[support:] != fingerprints[:-support]
                ],
            )
            run_starts = arrays.find_run_starts(fingerprints >> 32)
            packed = [
                part.tobytes()
                for part in np.split(fingerprints.astype(np.uint32), run_starts[1:])
            ]
            yield pa.record_batch(
                {"bucket": fingerprints[run_starts] >> 32, "prints": packed}
            )

    def filter_frequent(bucket: pa.Table) -> pa.Table:
        fingerprints = np.sort(
            np.frombuffer(b"".join(bucket["prints"].to_numpy()), np.uint32)
        )
        run_starts = arrays.find_run_starts(fingerprints)
        frequent = fingerprints[
            run_starts[np.diff(run_starts, append=len(fingerprints)) >= support]
        ]
        return pa.table(
            {
                "fingerprint": frequent.astype(np.int64)
                | bucket["bucket"][0].as_py() << 32
            }
        )

    bucketed = shard.select("lang", "text").mapInArrow(
        bucket_fingerprints, "bucket bigint, prints binary"
    )
    return bucketed.groupBy("bucket").applyInArrow(
        filter_frequent, "fingerprint bigint"
    )


def _choose_num_count_tasks(
    spark: SparkSession, text_bytes: int, n_candidates: int
) -> int:
    """Choose the number of counting tasks, using larger tasks when there are more candidates.

    Even a small task sees most candidates and shuffles a partial count for each. The result keeps all cores busy, and
    task size stops growing once the candidates exceed the number of totals that a task can hold.
    """
    task_bytes = _TEXT_BYTES_PER_COUNT * min(n_candidates, _COUNTS_HELD)
    return core_count(spark) * max(
        text_bytes // (core_count(spark) * max(task_bytes, _BUCKET_TEXT_BYTES)), 1
    )


def _count_candidates(
    texts: DataFrame,
    candidate_filter: BloomFilter,
    n_bits: int,
    config: PhraseMiningConfig,
) -> DataFrame:
    """Return ``lang, phrase, count`` over all shards, including the Bloom filter's few false positives."""

    def iter_counts(batches: Batches) -> Iterator[pa.Table]:
        for words in iter_word_streams(batches):
            yield words.totals()
            for n_words, starts, hashes in words.fingerprints(config.max_words):
                yield words.counts(
                    n_words,
                    starts[candidate_filter.matching(_to_fingerprints(hashes, n_bits))],
                )

    def count_partition(batches: Batches) -> Batches:
        for merged in merge_counts(iter_counts(batches), _COUNTS_AT_ONCE, _COUNTS_HELD):
            yield from merged.to_batches(100_000)

    partial_counts = texts.select("lang", "text").mapInArrow(
        count_partition, "lang string, phrase binary, count bigint"
    )
    return partial_counts.groupBy("lang", expr("string(phrase) AS phrase")).agg(
        F.sum("count").alias("count")
    )
