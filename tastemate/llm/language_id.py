"""Language identification that labels the spans of mixed-language text.

Each word's script narrows down the candidate languages, which are then scored by naive Bayes over character n-grams.
Viterbi decoding assigns a language to every word, with a penalty for each language switch, so that a loanword keeps
the language of its sentence while a full foreign sentence becomes a separate span.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, pmod, xxhash64

from tastemate.llm import arrays
from tastemate.llm.documents import (
    SLICE_BYTES,
    cache_per_worker,
    make_text_udf,
    text_or_empty,
    with_struct_fields,
)
from tastemate.llm.scripts import (
    FEATURE_BITS,
    MAX_GRAM,
    N_SCRIPTS,
    Alphabet,
    ScriptWords,
    alphabet,
)
from tastemate.operators.frames import alias_columns

UNDETERMINED = "und"

# Limits the size of the broadcast model, which takes 0.5 MB per language.
MAX_LANGUAGES = 256

# Minimum fraction of a language's words that must be in a script for the language to be a candidate for that script.
MIN_SCRIPT_SHARE = 0.01

# Maximum penalty a single word can give a candidate language, in natural-log units.
MAX_WORD_EVIDENCE = 6.0

# Interpolation weight that smooths each language's n-gram distribution toward the mean of all languages.
_SMOOTHING = 0.05
_N_GRAM_FEATURES = 1 << FEATURE_BITS

# Slice size budget, as text bytes times languages. Large slices vectorize each Viterbi step over many texts.
_SLICE_CELLS = 8 * 1024 * 1024
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model: ``log_odds[language, feature]`` of hashed n-grams and a ``written_in[language, script]`` mask."""

    languages: tuple[str, ...]
    log_odds: np.ndarray
    written_in: np.ndarray

    def word_scores(self, words: ScriptWords) -> np.ndarray:
        """Return ``[language, word]`` scores: 0 for the best language and ``-inf`` for those excluded by the script.

        A word in a script that no language uses scores 0 for all languages.
        """
        form_scripts = np.empty(len(words.form_offsets) - 1, np.uint8)
        form_scripts[words.form] = words.script
        scores = np.zeros((len(self.languages), len(form_scripts)), np.float32)
        is_candidate = self.written_in[:, form_scripts]
        for language in np.flatnonzero(is_candidate.any(axis=1)):
            position_scores = self.log_odds[language].take(words.features).sum(axis=0)
            scores[language] = (
                np.add.reduceat(position_scores, words.form_offsets[:-1]) / MAX_GRAM
            )
        best_scores = scores.max(axis=0, where=is_candidate, initial=-np.inf)
        excluded_scores = np.where(
            is_candidate.any(axis=0), np.float32(-np.inf), np.float32(0)
        )
        return np.where(
            is_candidate,
            np.maximum(scores - best_scores, -MAX_WORD_EVIDENCE),
            excluded_scores,
        ).take(words.form, axis=1)


def train_language_model(
    training_df: DataFrame, sample_per_language: int = 2000
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``. Rows with a null in either are dropped and texts are deduplicated.

    Languages with more than ``sample_per_language`` distinct texts are downsampled by hash to about that many.
    N-grams are counted on the executors, and only the fixed-size totals per language are collected to the driver.
    """
    training_df = training_df.select(
        *alias_columns(lang=col("lang").cast("string"), text=col("text").cast("string"))
    ).dropna()
    text_hashes = training_df.select("lang", xxhash64("text")).distinct()
    language_counts = sorted(
        text_hashes.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    counts = np.zeros((len(language_counts), _N_GRAM_FEATURES + N_SCRIPTS))
    if language_counts:
        language_idx = (
            array_position(lit([row.lang for row in language_counts]), col("lang")) - 1
        )
        n_texts = lit([row["count"] for row in language_counts])[language_idx]
        sample = training_df.filter(
            pmod(xxhash64("text"), n_texts) < sample_per_language
        )
        sample = sample.select(language_idx.alias("language"), "text").distinct()
        partial_counts = sample.mapInArrow(
            partial(_count_features, alphabet()), "cell bigint, n double"
        )
        totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    has_features = counts.any(axis=1)
    ngram_probs, script_shares = (
        block / block.sum(axis=1, keepdims=True)
        for block in np.hsplit(counts[has_features], [_N_GRAM_FEATURES])
    )
    mean_probs = ngram_probs.sum(axis=0) / max(len(ngram_probs), 1)
    ratio = np.divide(
        ngram_probs, mean_probs, out=np.ones_like(ngram_probs), where=mean_probs > 0
    )
    log_odds = np.log((1 - _SMOOTHING) * ratio + _SMOOTHING).astype(np.float32)
    languages = tuple(
        row.lang for row, has_words in zip(language_counts, has_features) if has_words
    )
    return LanguageModel(languages, log_odds, script_shares >= MIN_SCRIPT_SHARE)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns, computed from ``text`` only.

    ``spans`` are runs of words in the same language, as zero-based, end-exclusive character offsets.
    ``lang_pred`` is the language whose spans contain the most letters, with ties broken alphabetically.
    ``score`` is its fraction of all letters, times the model's confidence that those words are in that language.
    Letters in a script that no language uses lower the score, so a text with only such letters scores 0.

    Null texts and texts without letters are labelled ``und``, with score 0 and no spans. The same applies to all
    texts if the model has no languages.

    Texts are never truncated, duplicate rows are preserved, and empty input gives empty output. Other columns pass
    through unchanged, including nulls, unless an output column of the same name overwrites them.
    """
    get_model = cache_per_worker(
        docs.sparkSession,
        LanguageModel,
        model.languages,
        model.log_odds,
        model.written_in,
    )
    tables = alphabet()
    slice_bytes = _SLICE_CELLS // max(len(model.languages), 4)

    def identify(texts: pa.Array) -> pa.Array:
        texts = (
            arrays.decode_utf8(texts) if get_model().languages else [""] * len(texts)
        )
        return _identify_batch(get_model(), ScriptWords(tables, texts), switch_penalty)

    return with_struct_fields(
        docs, make_text_udf(identify, _RESULT_SCHEMA, slice_bytes)(text_or_empty())
    )


def viterbi(
    scores: np.ndarray, word_counts: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Decode the language of each word, given ``scores[language, word]`` and the number of words in each text.

    All texts are decoded as one batch. Words are packed in time-major order, longest text first, so that each step
    operates on contiguous memory.
    """
    n_active = len(word_counts) - np.bincount(word_counts).cumsum()[:-1]
    offsets = arrays.counts_to_offsets(n_active)
    word_to_slot = offsets[arrays.concat_ranges(0, word_counts)] + np.repeat(
        np.argsort(-word_counts).argsort(), word_counts
    )
    slot_to_word = np.empty_like(word_to_slot)
    slot_to_word[word_to_slot] = np.arange(len(word_to_slot))
    steps = list(
        zip(offsets[:-2].tolist(), offsets[1:-1].tolist(), n_active[1:].tolist())
    )

    # Score of the best path ending in each language, relative to the best path at the previous word.
    path_scores = scores.take(slot_to_word, axis=1)
    for prev_offset, offset, n in steps:
        prev_scores = path_scores[:, prev_offset : prev_offset + n]
        path_scores[:, offset : offset + n] += np.maximum(
            prev_scores - np.maximum.reduce(prev_scores), -switch_penalty
        )

    labels = path_scores.argmax(axis=0)
    is_self_transition = path_scores - path_scores.max(axis=0) >= -switch_penalty
    backpointers = np.where(
        is_self_transition,
        np.arange(len(path_scores), dtype=np.uint8)[:, None],
        labels.astype(np.uint8),
    )
    slots = np.arange(len(word_to_slot))
    for prev_offset, offset, n in reversed(steps):
        labels[prev_offset : prev_offset + n] = backpointers[
            labels[offset : offset + n], slots[prev_offset : prev_offset + n]
        ]
    return labels[word_to_slot]


def _count_features(
    tables: Alphabet, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield n-gram and script counts per language, keyed by their flat index (``cell``) in the count matrix."""
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            texts = arrays.decode_utf8(
                batch["text"].filter(pc.equal(batch["language"], language))
            )
            counts = np.zeros(_N_GRAM_FEATURES + N_SCRIPTS)
            for start, stop in arrays.chunk_by_size(
                np.array([len(text) for text in texts]), SLICE_BYTES
            ):
                words = ScriptWords(tables, texts[start:stop])
                weights = np.tile(
                    np.repeat(np.bincount(words.form), np.diff(words.form_offsets)),
                    MAX_GRAM,
                )
                counts[:_N_GRAM_FEATURES] += np.bincount(
                    words.features.ravel(), weights, _N_GRAM_FEATURES
                )
                counts[_N_GRAM_FEATURES:] += np.bincount(
                    words.script, minlength=N_SCRIPTS
                )
            nonzero_idx = np.flatnonzero(counts)
            yield pa.record_batch(
                {"cell": language * len(counts) + nonzero_idx, "n": counts[nonzero_idx]}
            )


def _identify_batch(
    model: LanguageModel, words: ScriptWords, switch_penalty: float
) -> pa.Array:
    n_texts = len(words.counts)
    n_languages = len(model.languages)
    language_names = pa.array([*model.languages, UNDETERMINED])
    text_idx = np.repeat(np.arange(n_texts), words.counts)
    predictions = np.full(n_texts, n_languages)
    score = np.zeros(n_texts)
    labels = text_idx
    if len(text_idx):
        word_scores = model.word_scores(words)
        labels = viterbi(word_scores, words.counts, switch_penalty)
        word_lengths = words.end - words.start
        known_script_lengths = word_lengths * model.written_in.any(axis=0)[words.script]
        letter_counts = np.bincount(
            text_idx * n_languages + labels, known_script_lengths, n_texts * n_languages
        ).reshape(n_texts, -1)
        top_language = letter_counts.argmax(axis=1)
        matching_idx = np.flatnonzero(labels == top_language[text_idx])
        log_scores = np.array(
            [
                np.bincount(text_idx[matching_idx], row[matching_idx], n_texts)
                for row in word_scores
            ]
        )
        odds = np.exp(log_scores - log_scores.max(axis=0))
        letter_share = letter_counts.max(axis=1) / np.maximum(
            np.bincount(text_idx, word_lengths, n_texts), 1
        )
        score = letter_share * odds[top_language, np.arange(n_texts)] / odds.sum(axis=0)
        predictions = np.where(words.counts > 0, top_language, n_languages)

    first_word_idx = arrays.find_run_starts(text_idx * n_languages + labels)
    last_word_idx = np.append(first_word_idx, len(labels))[1:] - 1
    spans = arrays.struct_array(
        start=words.start[first_word_idx],
        end=words.end[last_word_idx],
        lang=language_names.take(labels[first_word_idx]),
    )
    spans = arrays.list_array(
        np.bincount(text_idx[first_word_idx], minlength=n_texts), spans
    )
    return arrays.struct_array(
        lang_pred=language_names.take(predictions), score=score, spans=spans
    )
