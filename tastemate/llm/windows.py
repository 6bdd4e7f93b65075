"""Aho-Corasick automaton over all word windows (n-grams) of a benchmark, stored in flat arrays using word ids.

The states are the distinct n-grams up to the window length, numbered by length and then lexicographically. Every
suffix of a state is also a state, so a failure link simply drops the first word. Each state takes 13 bytes.

A state depends on at most one window of context, so the input is split into overlapping chunks (lanes) that are
advanced together in vectorized steps.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemate.llm import arrays
from tastemate.llm.phrases import NORMALISATION_TABLE

_ROOT, _UNKNOWN = 0, -1
_LANE_WORDS = 96


class WindowAutomaton:
    """Matcher for windows of ``window_words`` consecutive words from ``texts``. A shorter text is a single window."""

    def __init__(self, texts: pa.Array, window_words: int):
        words, text_ids = _split(texts)
        self._numbers = {
            word: word_id for word_id, word in enumerate(words.dictionary.to_pylist())
        }
        self._window_words = window_words
        word_ids = words.indices.to_numpy()
        starts = np.arange(len(word_ids))
        n_remaining = text_ids.searchsorted(text_ids, "right") - starts
        is_text_start = np.diff(text_ids, prepend=-1) > 0

        # The transition into a state is encoded as: parent state * vocabulary size + id of the last word.
        max_states = 2 + np.minimum(n_remaining, window_words).sum()
        codes, self._failure, self._has_output = (
            np.zeros(max_states, dtype) for dtype in (np.int64, np.int32, bool)
        )
        codes[_ROOT], state, level_offsets, outputs = (
            -1,
            np.zeros(len(starts) + 1, np.int64),
            [_ROOT, 1],
            [],
        )
        for length in range(1, window_words + 1):
            starts = starts[n_remaining[starts] >= length]
            new_codes, inverse = np.unique(
                state[starts] * len(self._numbers) + word_ids[starts + length - 1],
                return_inverse=True,
            )
            level = slice(level_offsets[-1], level_offsets[-1] + len(new_codes))
            next_state = level_offsets[-1] + inverse
            codes[level], self._failure[next_state] = new_codes, state[starts + 1]
            is_window = (length == window_words) | (
                is_text_start[starts] & (n_remaining[starts] == length)
            )
            self._has_output[level] = self._has_output[self._failure[level]]
            self._has_output[next_state[is_window]], state[starts] = True, next_state
            outputs.append(
                np.sort(next_state[is_window] << 32 | text_ids[starts[is_window]])
            )
            level_offsets.append(level.stop)
        outputs = np.concatenate(outputs)
        self._codes = codes[: level_offsets[-1]]
        self._firsts = level_offsets
        self._outputs = outputs[arrays.find_run_starts(outputs)]

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each text, yield its word count, the exclusive end position of each match, and the state at each match."""
        words, text_ids = _split(texts)
        vocab_ids = [
            self._numbers.get(word, _UNKNOWN)
            for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        # An out-of-vocabulary sentinel after each text resets the automaton to its root.
        stream = np.full(len(words) + len(texts), _UNKNOWN, np.int32)
        stream[np.arange(len(words)) + text_ids] = np.array(vocab_ids, np.int32)[
            words.indices.to_numpy()
        ]
        states = self._states(stream)
        word_counts = np.bincount(text_ids, minlength=len(texts))
        match_ends = np.flatnonzero(self._has_output[states])
        offsets = arrays.counts_to_offsets(word_counts + 1)
        for n_words, offset, ends in zip(
            word_counts.tolist(),
            offsets,
            np.split(match_ends, match_ends.searchsorted(offsets[1:-1])),
        ):
            yield (
                (n_words, ends - offset + 1, states[ends])
                if len(ends)
                else (n_words, ends, ends)
            )

    def windows(self, states: np.ndarray) -> tuple[np.ndarray, set[int]]:
        """Return the length of the longest match ending at each state, and the source text ids of all matches."""
        max_lengths = np.zeros(len(states), np.int64)
        text_ids = set()
        states = states.astype(np.int64)
        while self._has_output[states].any():
            start, stop = self._outputs.searchsorted([states << 32, states + 1 << 32])
            max_lengths = np.maximum(
                max_lengths,
                (stop > start) * (np.searchsorted(self._firsts, states, "right") - 1),
            )
            unique_idx = np.unique(states, return_index=True)[1]
            text_ids.update(
                (
                    self._outputs[
                        arrays.concat_ranges(
                            start[unique_idx], (stop - start)[unique_idx]
                        )
                    ]
                    & 0xFFFFFFFF
                ).tolist()
            )
            states[:] = self._failure[states]
        return max_lengths, text_ids

    def _states(self, stream: np.ndarray) -> np.ndarray:
        """Return the automaton state after each word in ``stream``."""
        overlap = self._window_words - 1
        padded = np.pad(
            stream, (overlap, -len(stream) % _LANE_WORDS), constant_values=_UNKNOWN
        )
        lanes = np.lib.stride_tricks.sliding_window_view(padded, overlap + _LANE_WORDS)[
            ::_LANE_WORDS
        ].T.copy()
        state = np.zeros(lanes.shape[1], np.int32)
        for word_ids in lanes:
            # Every vocabulary word has a unigram state, which is the fallback when no longer n-gram matches.
            next_state = word_ids + 1
            active_lanes = np.flatnonzero((word_ids != _UNKNOWN) & (state != _ROOT))
            state = state[active_lanes]
            while len(active_lanes):
                codes = (
                    state.astype(np.int64) * len(self._numbers) + word_ids[active_lanes]
                )
                candidates = self._codes.searchsorted(codes)
                has_transition = self._codes.take(candidates, mode="clip") == codes
                next_state[active_lanes[has_transition]], state = (
                    candidates[has_transition],
                    self._failure[state],
                )
                is_active = ~has_transition & (state != _ROOT)
                active_lanes = active_lanes[is_active]
                state = state[is_active]
            word_ids[:] = state = next_state
        return lanes[overlap:].T.ravel()[: len(stream)]


def _split(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the normalised, dictionary-encoded words of all texts, and the index of each word's source text."""
    normalised = pa.array(
        [text.translate(NORMALISATION_TABLE) for text in arrays.texts_to_bytes(texts)],
        pa.large_binary(),
    )
    parts = pc.split_pattern(normalised, b" ")
    is_word = pc.greater(pc.binary_length(parts.flatten()), 0)
    return (
        parts.flatten().filter(is_word).dictionary_encode(),
        parts.value_parent_indices().filter(is_word).to_numpy(),
    )
