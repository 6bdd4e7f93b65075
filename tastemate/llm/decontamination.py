"""Detection of benchmark contamination: passages of benchmark questions and answers in training documents.

All word windows (n-grams) of the benchmark go into one Aho-Corasick automaton, which each Python worker builds once.
Documents are scanned map-side, without a shuffle, and each match is mapped back to offsets in the original text.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tastemate.llm.arrays import chunk_by_size
from tastemate.llm.documents import cache_per_worker, text_or_empty, with_struct_fields
from tastemate.llm.phrases import TokenizedText
from tastemate.llm.windows import WindowAutomaton
from tastemate.operators.frames import alias_columns, total
from tastemate.sources.scratch import replace_materialized

# The automaton uses about 25 bytes of memory per byte of benchmark text, in every Python worker.
AUTOMATON_TEXT_BYTES = 32 * 1024 * 1024

_SLICE_BYTES = 2 * 1024 * 1024

_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPANS_TYPE = f"array<struct<{', '.join(f'{name}: bigint' for name in _SPAN_FIELDS)}>>"
_MATCH_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int64()))),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = 10,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Match documents against a benchmark, adding ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated``.

    A window is ``window_words`` consecutive words from one of an item's ``text_columns``, such as its question or its
    answer. A shorter text forms a single window, and a null text or one without words has none. A word is a hit if it
    lies inside an occurrence of a window. ``spans`` are the maximal runs of hits, as 0-based, end-exclusive word
    indices and character offsets into ``text``. ``item_ids`` are the sorted distinct ids, as strings. Duplicate items
    count once, and an item with a null id produces hits but is not listed. An empty benchmark matches nothing.

    The benchmark's size is checked before it is broadcast. Above ``automaton_text_bytes`` it is hash-partitioned into
    parts of about that size, and the corpus is scanned and materialized once per part, with the same result.

    Texts are never truncated, duplicate rows each get a result, and empty input returns no rows. Other columns pass
    through, including nulls, unless an output column of the same name overwrites them.
    """
    texts = explode(array(*(col(name).cast("string") for name in text_columns)))
    items = (
        benchmark.select(*alias_columns(id=col("item_id").cast("string"), text=texts))
        .filter("text != ''")
        .distinct()
    )
    n_parts = max(
        1,
        math.ceil(
            items.agg(total(octet_length("text"))).first()[0] / automaton_text_bytes
        ),
    )

    empty_matches = {
        "item_ids": array().cast("array<string>"),
        "spans": array().cast(_SPANS_TYPE),
    }
    result = materialized = docs.withColumns(
        {"n_words": lit(0), "n_hit": lit(0)} | empty_matches
    )
    for part in range(n_parts):
        if part:
            result = materialized = replace_materialized(materialized, result)
        part_items = items.filter(pmod(xxhash64("id", "text"), lit(n_parts)) == part)
        part_items = part_items.select("id", col("text").cast("binary")).toArrow()
        get_matcher = cache_per_worker(
            docs.sparkSession, partial(_BenchmarkMatcher, window_words), part_items
        )
        result = with_struct_fields(
            result, _make_scan_udf(get_matcher)(text_or_empty(), "item_ids", "spans")
        )
    return result.withColumn("contaminated", col("n_hit") > 0)


class _BenchmarkMatcher:
    """Worker-side matcher for one part of the benchmark."""

    def __init__(self, window_words: int, items: pa.Table):
        self._automaton = WindowAutomaton(items["text"], window_words)
        self._ids = items["id"].to_pylist()

    def findings(
        self, texts: pa.Array, item_ids: pa.Array, spans: pa.Array
    ) -> Iterator[dict]:
        """Yield each text's matches, merged with those from earlier parts of the benchmark."""
        rows = zip(self._automaton.scan(texts), item_ids.to_pylist(), spans.to_pylist())
        for i, ((n_words, stops, states), ids, doc_spans) in enumerate(rows):
            if len(stops):
                (lengths, items), text = self._automaton.windows(states), TokenizedText(
                    texts[i].as_buffer().to_pybytes()
                )
                ids = sorted({*ids, *(self._ids[item] for item in items)} - {None})
                prev_ranges = np.array(
                    [(span["first_word"], span["end_word"]) for span in doc_spans],
                    np.int64,
                ).reshape(-1, 2)
                runs = _merge_word_ranges(
                    *np.hstack([[stops - lengths, stops], prev_ranges.T])
                )
                doc_spans = [
                    dict(zip(_SPAN_FIELDS, (*run, *text.original_span(*run))))
                    for run in runs
                ]
            n_hit = sum(span["end_word"] - span["first_word"] for span in doc_spans)
            yield {
                "n_words": n_words,
                "n_hit": n_hit,
                "item_ids": ids,
                "spans": doc_spans,
            }


def _make_scan_udf(get_matcher: Callable[[], _BenchmarkMatcher]) -> Callable:
    def scan(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            for start, stop in chunk_by_size(
                pc.binary_length(columns[0]).to_numpy(), _SLICE_BYTES
            ):
                yield pa.array(
                    get_matcher().findings(*(column[start:stop] for column in columns)),
                    _MATCH_RESULT_TYPE,
                )

    return arrow_udf(
        scan,
        f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS_TYPE}",
    )


def _merge_word_ranges(starts: np.ndarray, stops: np.ndarray) -> list[list[int]]:
    """Merge overlapping and adjacent word ranges into maximal runs."""
    is_hit = (
        np.bincount(starts, minlength=stops.max() + 1) - np.bincount(stops)
    ).cumsum() > 0
    return np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).tolist()
