"""Compute n-gram fingerprints and exact n-gram counts for a slice of texts within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemate.llm import arrays

# N-grams never span these delimiters.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

_NORMALISATION_TABLE = bytes.maketrans(
    PHRASE_DELIMITERS + b"\t", b"\n" * len(PHRASE_DELIMITERS) + b" "
).lower()

_SLICE_BYTES = 1024 * 1024

COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string(), "phrase": pa.binary(), "count": pa.int64()}
)

# Running totals are partitioned by phrase length, so merging only needs extra memory for one partition at a time.
_TOTAL_PARTS = 16


class WordStream:
    """The words of a batch of texts, with A-Z lower-cased, each encoded as vocabulary, segment and language indices."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        normalised = pa.array(
            [
                text.translate(_NORMALISATION_TABLE)
                for text in arrays.texts_to_bytes(texts)
            ],
            pa.large_binary(),
        )
        segments = pc.split_pattern(normalised, b"\n")
        words = pc.split_pattern(segments.flatten(), b" ")
        is_word = pc.greater(pc.binary_length(words.flatten()), 0)
        encoded_words = words.flatten().filter(is_word).dictionary_encode()
        langs = langs.dictionary_encode()
        self._spellings = encoded_words.dictionary
        self._word_no = encoded_words.indices.to_numpy()
        self._piece_no = words.value_parent_indices().filter(is_word).to_numpy()
        self._langs = langs.dictionary
        self._lang_no = langs.indices.take(segments.value_parent_indices()).to_numpy()[
            self._piece_no
        ]

    def fingerprints(
        self, max_words: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``n_words, starts, hashes`` for n-grams of 1 to ``max_words`` words. Hashes include the language."""
        word_hashes = _hash_values(self._spellings)[self._word_no]
        starts = np.arange(len(self._word_no))
        hashes = _hash_values(self._langs)[self._lang_no]
        has_next_word = np.append(self._piece_no[1:] == self._piece_no[:-1], False)
        for n_words in range(1, max_words + 1):
            last_idx = starts + (n_words - 1)
            hashes = arrays.splitmix64(
                arrays.splitmix64(hashes) + word_hashes[last_idx]
            )
            yield n_words, starts, hashes
            extendable_idx = np.flatnonzero(has_next_word[last_idx])
            starts = starts[extendable_idx]
            hashes = hashes[extendable_idx]

    def counts(self, n_words: int, starts: np.ndarray) -> pa.Table:
        """Return exact ``lang, phrase, count`` rows for the n-grams at ``starts``, grouping by words, not by hash."""
        keys = {"lang": self._lang_no[starts]} | {
            str(i): self._word_no[starts + i] for i in range(n_words)
        }
        counted = (
            pa.table(keys)
            .group_by(list(keys), use_threads=False)
            .aggregate([([], "count_all")])
        )
        words = [self._spellings.take(counted[str(i)]) for i in range(n_words)]
        space, empty = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
        phrases = (
            pc.binary_join_element_wise(*words, space)
            if words
            else pa.repeat(empty, len(counted))
        )
        return pa.table(
            {
                "lang": self._langs.take(counted["lang"]),
                "phrase": phrases,
                "count": counted["count_all"],
            }
        )

    def totals(self) -> pa.Table:
        """Return the total word count per language, represented as the count of the empty phrase."""
        return self.counts(0, np.arange(len(self._word_no)))


def iter_word_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[WordStream]:
    """Yield word streams of about 1 MB each from non-null ``lang, text`` batches, without splitting a text."""
    for batch in batches:
        for start, stop in arrays.chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _SLICE_BYTES
        ):
            yield WordStream(batch["lang"][start:stop], batch["text"][start:stop])


def merge_counts(
    tables: Iterable[pa.Table], batch_size: int, flush_threshold: int
) -> Iterator[pa.Table]:
    """Sum ``COUNTS_SCHEMA`` tables by language and phrase.

    The buffer is flushed whenever it reaches ``flush_threshold`` rows and at the end. A phrase can appear once per flush.
    """
    buffer: dict[int, pa.Table] = {}
    for batch in arrays.coalesce_parts(
        (table.cast(COUNTS_SCHEMA) for table in tables), batch_size, pa.concat_tables
    ):
        part_ids = pc.binary_length(batch["phrase"]).to_numpy() % _TOTAL_PARTS
        for part in range(_TOTAL_PARTS):
            rows = pa.concat_tables(
                [
                    buffer.get(part, COUNTS_SCHEMA.empty_table()),
                    batch.filter(pa.array(part_ids == part)),
                ]
            )
            sums = rows.group_by(["lang", "phrase"], use_threads=False).aggregate(
                [("count", "sum")]
            )
            buffer[part] = sums.rename_columns({"count_sum": "count"})
        pa.default_memory_pool().release_unused()
        if sum(map(len, buffer.values())) >= flush_threshold:
            yield from buffer.values()
            buffer.clear()
    yield from buffer.values()


def _hash_values(values: pa.Array) -> np.ndarray:
    """Hash each value, prefixed with a sentinel so that even an empty value has a byte to hash."""
    binary_type = pa.large_binary()
    prefixed = pc.binary_join_element_wise(
        pa.scalar(b"", binary_type),
        values.cast(binary_type),
        pa.scalar(b"^", binary_type),
    )
    offsets = arrays.counts_to_offsets(pc.binary_length(prefixed).to_numpy())
    data = np.frombuffer(prefixed.buffers()[2] or b"", np.uint8, offsets[-1])
    return arrays.hash_runs(data + np.uint16(1), offsets[:-1])
