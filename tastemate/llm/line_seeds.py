"""Line normalisation, *spaced seeds* for generating candidate pairs, and bit sketches for filtering them.

A seed consists of the characters selected by a fixed mask at some position in a line. A mask with gaps spans more
characters than it selects, so chance matches are rare and adjacent seeds tolerate different edits (Ma, Tromp and Li, 2002).
"""

import sys
from functools import cache

import numpy as np
import regex

from tastemate.llm import arrays

# Parallel arrays of seed hashes and their line indices.
Sample = tuple[np.ndarray, np.ndarray]

_SPACE = ord(" ")

# Seed masks by minimum line length. With the first, lines at 80% similarity always share a seed (pigeonhole principle).
SEED_MASKS = {
    0: "####",
    20: "###.###",
    35: "###.#.##.##",
    55: "###.##..#.#.###",
    110: "###..#.#...##.#..###",
    250: "##.#...##..#....#.#..###",
}

# Number of padding characters that seeds can cover at each end of a line.
_MARGIN = 2

# Sketches use a low-weight mask, so that about 40% of their seeds still match at 80% similarity.
_SKETCH_MASK, _SKETCH_MARGIN, _SKETCH_BITS = "#..#.#...#", 5, 512

# Sketches of shorter lines are uninformative, so they are treated as close to every other sketch.
_MIN_SKETCH_LENGTH = 20

_HASH_MULTIPLIERS = arrays.splitmix64(np.arange(8, dtype=np.uint64)) | np.uint64(1)


@cache
def folding_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters, marks and digits, keeps line feeds and maps the rest to spaces."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    for match in regex.finditer(
        r"[\p{L}\p{M}\p{N}\n]+", "".join(map(chr, range(len(table))))
    ):
        table[match.start() : match.end()] = [
            ord(character.lower()[0]) for character in match[0]
        ]
    return table


def normalise_lines(fold_table: np.ndarray, text: str) -> list[str]:
    """Split a text into lines and return their normalised forms."""
    folded = fold_table.take(arrays.to_code_points(text))
    keep_mask = folded != _SPACE
    keep_mask[1:] |= folded[:-1] > _SPACE
    return [
        line.rstrip(" ")
        for line in folded[keep_mask].tobytes().decode("utf-32-le").split("\n")
    ]


def seeds(lines: list[str], n_seeds: int, min_percent: int) -> Sample:
    """Sample about ``n_seeds`` seeds from each line.

    Each line is also sampled with the masks of any longer lines that it could match.
    """
    lengths = np.array([len(line) for line in lines], np.int64)
    min_lengths = np.array(list(SEED_MASKS))
    min_mask_idx, max_mask_idx = (
        min_lengths.searchsorted(n, "right") - 1
        for n in (lengths, lengths * 100 // max(min_percent, 1))
    )
    samples = []
    for mask_idx, mask in enumerate(SEED_MASKS.values()):
        line_indices = np.flatnonzero(
            (min_mask_idx <= mask_idx) & (mask_idx <= max_mask_idx)
        )
        samples += _sample_seeds_adaptively(lines, line_indices, mask, n_seeds, _MARGIN)
    return tuple(map(np.concatenate, zip(*samples)))


def _sample_seeds_adaptively(
    lines: list[str], line_indices: np.ndarray, mask: str, n_seeds: int, margin: int
) -> list[Sample]:
    """Sample seeds from the selected lines, doubling the sample size for repetitive lines with too few distinct seeds."""
    samples = [(np.empty(0, np.uint64), line_indices[:0])]
    sample_size = n_seeds
    while len(line_indices):
        pending_lines = [lines[i] for i in line_indices.tolist()]
        lengths = np.array([len(line) for line in pending_lines], np.int64)
        hashes, line_no = _sample_seeds_by_threshold(
            pending_lines, lengths, mask, sample_size, margin
        )
        seen = np.zeros((len(pending_lines), 4 * n_seeds), bool)
        seen.ravel()[
            line_no * (4 * n_seeds)
            + ((hashes >> 32) * (4 * n_seeds) >> 32).view(np.int64)
        ] = True
        is_done = (2 * np.count_nonzero(seen, axis=1) >= n_seeds) | (
            lengths < sample_size
        )
        is_accepted = is_done[line_no]
        samples.append((hashes[is_accepted], line_indices[line_no[is_accepted]]))
        line_indices, sample_size = line_indices[~is_done], 2 * sample_size
    return samples


def _sample_seeds_by_threshold(
    lines: list[str], lengths: np.ndarray, mask: str, sample_size: int, margin: int
) -> Sample:
    """Keep seeds whose hash is below a threshold based only on line length, so similar lines are sampled consistently."""
    code_points = arrays.to_code_points(
        "\n" * margin + ("\n\n" * margin).join(lines) + "\n" * (margin + len(mask) + 16)
    )
    char_bytes = (code_points + (code_points >> 8) * 157).astype(np.uint8)
    # Read eight characters at a time as one integer, then use a bitmask to zero the characters in the mask's gaps.
    windows = np.ndarray(len(char_bytes) - 8, "<u8", char_bytes, strides=1).copy()
    offsets = arrays.counts_to_offsets(lengths + 2 * margin)
    hashes = np.full(offsets[-1], len(mask), np.uint64)
    for mask_offset, multiplier in zip(range(0, len(mask), 8), _HASH_MULTIPLIERS):
        bitmask = int.from_bytes(
            bytes(255 * (char == "#") for char in mask[mask_offset : mask_offset + 8]),
            "little",
        )
        hashes ^= windows[mask_offset : mask_offset + len(hashes)] & np.uint64(bitmask)
        hashes *= multiplier
        hashes ^= hashes >> np.uint64(32)
    hashes *= _HASH_MULTIPLIERS[-1]
    n_positions = np.maximum(np.diff(offsets) - len(mask) + 1, 1)
    thresholds = (np.minimum(sample_size / n_positions, 1) * (2**32 - 1)).astype(
        np.uint32
    )
    positions = np.flatnonzero(
        hashes.view("<u4")[1::2] <= thresholds.repeat(np.diff(offsets))
    )
    line_no = np.arange(len(lines)).repeat(np.diff(positions.searchsorted(offsets)))
    is_in_bounds = positions - offsets[line_no] < n_positions[line_no]
    return arrays.splitmix64(hashes[positions[is_in_bounds]]), line_no[is_in_bounds]


def sketches(lines: list[str], min_correlation: float) -> tuple[np.ndarray, np.ndarray]:
    """Return ``[line, byte]`` bit sketches of sampled low-weight seeds, and each line's distance tolerance (*slack*).

    For two sketches with bit correlation ``min_correlation``, the Hamming distance equals the sum of their slack values.
    """
    lengths = np.array([len(line) for line in lines], np.int64)
    bits = np.zeros((len(lines), _SKETCH_BITS), bool)
    for hashes, line_no in _sample_seeds_adaptively(
        lines, np.arange(len(lines)), _SKETCH_MASK, _SKETCH_BITS // 2, _SKETCH_MARGIN
    ):
        bits.ravel()[
            line_no * _SKETCH_BITS + (hashes.view(np.int64) & _SKETCH_BITS - 1)
        ] = True
    bits = np.packbits(bits, axis=1)
    n_set_bits = np.bitwise_count(bits.view(np.uint64)).sum(axis=1)
    slack = (1 - min_correlation) * n_set_bits * (1 - n_set_bits / _SKETCH_BITS)
    return bits, np.where(lengths < _MIN_SKETCH_LENGTH, _SKETCH_BITS, slack).astype(
        np.float32
    )
