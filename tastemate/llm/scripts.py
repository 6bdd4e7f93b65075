"""Unicode script detection and tokenization of text into single-script words."""

import sys
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex

from tastemate.llm import arrays

# Unicode ranges of the supported scripts. Letters outside these ranges share one fallback script.
SCRIPT_RANGES = {
    "latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "gurmukhi": [(0x0A00, 0x0A7F)],
    "gujarati": [(0x0A80, 0x0AFF)],
    "tamil": [(0x0B80, 0x0BFF)],
    "telugu": [(0x0C00, 0x0C7F)],
    "kannada": [(0x0C80, 0x0CFF)],
    "malayalam": [(0x0D00, 0x0D7F)],
    "thai": [(0x0E00, 0x0E7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "ethiopic": [(0x1200, 0x137F)],
    "kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# Script ID 0 is reserved for characters that are neither letters nor marks, and ID 1 for letters outside the ranges.
N_SCRIPTS = len(SCRIPT_RANGES) + 2

# Word features are character n-grams up to this length, hashed into a fixed-size feature space.
MAX_GRAM = 3
FEATURE_BITS = 17


class Alphabet(NamedTuple):
    """Lookup tables by code point: script ID, letter flag and lowercase code point (0 for non-word characters)."""

    script: np.ndarray
    is_letter: np.ndarray
    lower: np.ndarray


@cache
def alphabet() -> Alphabet:
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    script = np.ones(len(all_chars), np.uint8)
    is_letter = np.zeros(len(all_chars), bool)
    lower = np.zeros(len(all_chars), np.uint32)
    for script_id, script_ranges in enumerate(SCRIPT_RANGES.values(), start=2):
        for first, last in script_ranges:
            script[first : last + 1] = script_id
    for match in regex.finditer(r"(\p{L}+)|\p{M}+", all_chars):
        lower[match.start() : match.end()] = [ord(char.lower()[0]) for char in match[0]]
        is_letter[match.start() : match.end()] = bool(match[1])
    script[lower == 0] = 0
    return Alphabet(script, is_letter, lower)


class ScriptWords:
    """The words in a batch of texts, stored as flat arrays.

    A word is a run of letters and marks in a single script that contains at least one letter.

    Attributes:
        counts: The number of words in each text.
        start, end: Each word's character offsets in its text.
        script: Each word's script ID.
        form: Each word's index into the distinct lowercase words.
        features: The concatenated n-gram hashes of the distinct words, indexed by ``[n, position]``.
        form_offsets: The start offset of each distinct word in ``features``.
    """

    def __init__(self, tables: Alphabet, texts: list[str]):
        code_points = arrays.to_code_points(" ".join(["", *texts, ""])).astype(np.intp)
        scripts = tables.script.take(code_points)
        lower = tables.lower.take(code_points)
        run_starts = arrays.find_run_starts(scripts)
        word_runs = np.flatnonzero(scripts[run_starts])
        hashes = arrays.hash_runs(lower, run_starts[word_runs])
        has_letter = np.logical_or.reduceat(
            tables.is_letter.take(code_points), run_starts[word_runs]
        )
        starts = run_starts[word_runs[has_letter]]
        ends = run_starts[word_runs[has_letter] + 1]

        text_starts = arrays.counts_to_offsets([len(text) + 1 for text in texts]) + 1
        self.counts = np.diff(starts.searchsorted(text_starts))
        base_offsets = np.repeat(text_starts[:-1], self.counts)
        self.start = starts - base_offsets
        self.end = ends - base_offsets
        self.script = scripts[starts]

        self.form, unique_hashes = pd.factorize(hashes[has_letter])
        form_to_word = np.empty(len(unique_hashes), np.int64)
        form_to_word[self.form] = np.arange(len(starts))
        # Terminate each word with a 0 so that n-grams capture word boundaries.
        lengths = (ends - starts)[form_to_word] + 1
        self.form_offsets = arrays.counts_to_offsets(lengths)
        char_codes = lower[arrays.concat_ranges(starts[form_to_word], lengths)].astype(
            np.uint64
        )
        char_codes[self.form_offsets[1:] - 1] = 0
        self.features = _hash_ngrams(char_codes)


def _hash_ngrams(char_codes: np.ndarray) -> np.ndarray:
    features, hashes = [], char_codes
    for length in range(1, MAX_GRAM + 1):
        hashes = arrays.splitmix64(hashes + np.uint64(length << 32))
        features.append((hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64))
        hashes = np.roll(hashes * (char_codes != 0), 1) + char_codes
    return np.array(features)
