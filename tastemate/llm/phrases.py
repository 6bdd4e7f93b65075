"""Match many phrases in a single pass over a text, using an Aho-Corasick automaton over normalised words.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. The normalised form delimits
the UTF-8 bytes of each word with single spaces, so phrases match whole words regardless of the original separators.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import Any

import ahocorasick
import numpy as np

from tastemate.llm.arrays import counts_to_offsets

NORMALISATION_TABLE = bytes(
    b if b > 0x7F or bytes([b]).isalnum() else ord(" ") for b in range(256)
).lower()


class TokenizedText:
    """The normalised words of a text, with a mapping back to character offsets in the original."""

    def __init__(self, raw: bytes):
        self.raw = raw
        self.words = raw.translate(NORMALISATION_TABLE).split()

    def __len__(self) -> int:
        return len(self.words)

    @cached_property
    def character_spans(self) -> np.ndarray:
        """The ``[start, stop)`` character offsets of each word in the original text."""
        data = np.frombuffer(self.raw.translate(NORMALISATION_TABLE), np.uint8)
        boundaries = np.flatnonzero(
            np.diff(data != ord(" "), prepend=False, append=False)
        )
        continuation_bytes = np.flatnonzero(data >> 6 == 0b10)
        return (boundaries - continuation_bytes.searchsorted(boundaries)).reshape(-1, 2)

    @cached_property
    def words_before(self) -> dict[int, int]:
        """A mapping from the offset of each space in the normalised form to the number of words before it."""
        space_offsets = counts_to_offsets(
            [len(word) + 1 for word in self.words]
        ).tolist()
        return dict(zip(space_offsets, range(len(space_offsets))))

    def original_span(self, start: int, stop: int) -> tuple[int, int]:
        return int(self.character_spans[start, 0]), int(
            self.character_spans[stop - 1, 1]
        )


class PhraseFinder:
    """Phrase matcher backed by a single Aho-Corasick automaton. Each phrase maps to a value, such as a label."""

    def __init__(self, phrases: dict[tuple[bytes, ...], Any]):
        self._automaton = ahocorasick.Automaton()
        for words, value in phrases.items():
            self._automaton.add_word(_to_search_string(words), (len(words), value))
        self._automaton.make_automaton()

    def find(self, text: TokenizedText) -> Iterator[tuple[int, int, Any]]:
        """Yield the ``[start, stop)`` word indices and the value of every match, including overlapping matches."""
        if len(self._automaton):
            for end_offset, (n_words, value) in self._automaton.iter(
                _to_search_string(text.words)
            ):
                stop = text.words_before[end_offset]
                yield stop - n_words, stop, value


def _to_search_string(words: Sequence[bytes]) -> str:
    return f" {b' '.join(words).decode('latin-1')} "
