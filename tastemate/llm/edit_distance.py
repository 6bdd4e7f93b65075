"""Vectorized edit distance threshold checks for many pairs of lines.

Only the band of diagonals that an alignment within the limit can reach is computed, one column at a time as bit vectors
(Myers, 1999; Hyyrö, 2003). Each pair occupies a *lane* of one big integer, so a step of the recurrence advances
hundreds of pairs. A pair is dropped as soon as it exceeds its limit.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tastemate.llm.arrays import to_code_points, counts_to_offsets

# Steps between early-exit checks. The count must fit in the padding byte that stops carries from crossing into the
# next lane.
_STEPS = 128
_LANE_BYTES_AT_ONCE = 4096

# Initial band width in diagonals for long lines, and the factor by which it grows on each retry.
_NARROW_BAND, _BAND_GROWTH = 512, 8

# The prefilter compares prefixes and suffixes in 64-character words. Unrelated text needs at least this many edits per word.
_EDITS_PER_WORD, _MAX_WORDS = 40, 6

# Minimum number of pairs worth prefiltering, and the largest batch whose state fits in the CPU cache.
_FEWEST_SCREENED, _SCREENED_AT_ONCE = 128, 8192


def may_be_similar(
    lines: np.ndarray, pairs: np.ndarray, min_percent: int
) -> np.ndarray:
    """Prefilter pairs for :func:`meets_edit_similarity`, with no false negatives and few false positives.

    ``pairs`` holds two rows of indices into ``lines``. Trimming the same number of characters from the same end of two
    lines never increases their distance. Lines that merely share a phrase can therefore be rejected by their prefixes
    or suffixes, and each line is encoded once for many pairs.
    """
    lengths = np.array([len(line) for line in lines], np.int64)
    pairs = np.where(np.greater_equal(*lengths[pairs]), pairs, pairs[::-1])
    limits = lengths[pairs[0]] * (100 - min_percent) // 100
    is_candidate = np.subtract(*lengths[pairs]) <= limits
    words_needed = limits // _EDITS_PER_WORD + 1
    affix_lengths = lengths[pairs] - np.maximum(
        lengths[pairs[0]] - 64 * words_needed, 0
    )
    for n_words in range(1, _MAX_WORDS + 1):
        for affix_slice in (slice(64 * n_words), slice(None, -64 * n_words - 1, -1)):
            pending = np.flatnonzero(is_candidate & (words_needed == n_words))
            if len(pending) < _FEWEST_SCREENED:
                break
            for batch in np.array_split(pending, 1 + len(pending) // _SCREENED_AT_ONCE):
                batch = batch[np.argsort(-affix_lengths[1, batch])]
                line_ids, inverse = np.unique(pairs[:, batch], return_inverse=True)
                affixes = to_code_points(
                    "".join(
                        line[affix_slice].ljust(64 * n_words)
                        for line in lines[line_ids]
                    )
                )
                distances = _folded_edit_distances(
                    affixes.reshape(len(line_ids), -1),
                    inverse.reshape(2, -1),
                    affix_lengths[:, batch],
                )
                is_candidate[batch] = distances <= limits[batch]
    return is_candidate


def _folded_edit_distances(
    code_points: np.ndarray, pairs: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return lower bounds on the edit distances of pairs of rows, truncated to ``lengths``.

    ``lengths[1]`` must be in descending order. Characters are folded into 64 classes, which can only lower a distance.
    """
    symbols = ((code_points ^ code_points >> 1 & 32) & 63).astype(np.uint8).T.copy()
    match_masks = np.zeros((len(symbols) // 64, 64 * len(code_points)), np.uint64)
    offsets = 64 * np.arange(len(code_points))
    for idx, column in enumerate(symbols):
        match_masks[idx // 64, offsets + column] |= np.uint64(1 << idx % 64)
    vn = np.zeros((len(match_masks), pairs.shape[1]), np.uint64)
    vp, pattern_offsets = ~vn, offsets[pairs[0]]
    for column, n_active in zip(
        symbols, np.searchsorted(-lengths[1], -np.arange(lengths[1, 0]))
    ):
        idx = pattern_offsets[:n_active] + column.take(pairs[1, :n_active])
        hp_carry = 1
        hn_carry = 0
        for mask_word, vp_word, vn_word in zip(
            match_masks, vp[:, :n_active], vn[:, :n_active]
        ):
            eq = mask_word.take(idx) | hn_carry
            d0 = ((eq & vp_word) + vp_word) ^ vp_word | eq | vn_word
            hp, hn = vn_word | ~(d0 | vp_word), d0 & vp_word
            hp, hp_carry, hn, hn_carry = (
                hp << 1 | hp_carry,
                hp >> 63,
                hn << 1 | hn_carry,
                hn >> 63,
            )
            np.bitwise_or(hn, ~(d0 | hp), out=vp_word)
            np.bitwise_and(hp, d0, out=vn_word)
    row_mask = (
        1
        << np.clip(
            lengths[0] - 64 * np.arange(len(match_masks))[:, None], 0, 64
        ).astype(np.uint64)
    ) - 1
    n_positive, n_negative = (
        np.bitwise_count(bits & row_mask).sum(axis=0, dtype=np.int64)
        for bits in (vp, vn)
    )
    return lengths[1] + n_positive - n_negative


def meets_edit_similarity(
    left_lines: list[str], right_lines: list[str], min_percent: int
) -> np.ndarray:
    """Return, for each pair, whether ``1 - Levenshtein distance / longer length`` is at least ``min_percent``."""
    pairs = [
        (a, b) if len(a) >= len(b) else (b, a)
        for a, b in zip(left_lines, right_lines, strict=True)
    ]
    limits = np.array(
        [len(longer) * (100 - min_percent) // 100 for longer, _ in pairs], np.int64
    )
    length_diffs = np.array(
        [len(longer) - len(shorter) for longer, shorter in pairs], np.int64
    )
    for i in np.flatnonzero(limits > _NARROW_BAND):
        pairs[i] = _strip_common_affixes(*pairs[i])

    is_similar = np.zeros(len(pairs), bool)
    pending = np.flatnonzero(length_diffs <= limits)
    band = _NARROW_BAND
    while len(pending):
        n_bytes = np.minimum(limits, length_diffs + band)[pending] // 8 + 1
        n_bytes = np.ceil(1.25 ** np.ceil(np.log(n_bytes) / np.log(1.25))).astype(
            np.int64
        )
        for width in np.unique(n_bytes).tolist():
            same_width = pending[n_bytes == width]
            for batch in np.array_split(
                same_width,
                min(
                    len(same_width), 1 + len(same_width) * width // _LANE_BYTES_AT_ONCE
                ),
            ):
                is_similar[batch] = _within(
                    [pairs[i] for i in batch], limits[batch], width
                )
        pending = pending[
            ~is_similar[pending] & (length_diffs + band < limits)[pending]
        ]
        band *= _BAND_GROWTH
    return is_similar


def _strip_common_affixes(longer: str, shorter: str) -> tuple[str, str]:
    for _ in range(2):
        prefix_len = np.append(
            to_code_points(longer[: len(shorter)]) != to_code_points(shorter), True
        ).argmax()
        longer = longer[prefix_len:][::-1]
        shorter = shorter[prefix_len:][::-1]
    return longer, shorter


def _within(
    pairs: list[tuple[str, str]], limits: np.ndarray, n_bytes: int
) -> np.ndarray:
    """Return whether each pair's edit distance, restricted to a band of ``8 * n_bytes`` diagonals, is within its limit."""
    lengths = np.array([len(line) for pair in pairs for line in pair])
    # Lines are right-padded with symbol 0, which leaves distances unchanged, and left-padded with 1, which never matches.
    symbols = np.append(
        to_code_points("".join(line for pair in pairs for line in pair)) + 2,
        np.uint32([1, 0]),
    )
    symbols = symbols.astype(np.min_scalar_type(symbols.max()))
    starts, lengths = (
        counts_to_offsets(lengths)[:-1].reshape(-1, 2).T,
        lengths.reshape(-1, 2).T,
    )

    def read_symbols(side: int, lanes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        indices = np.where(
            positions < lengths[side, lanes, None],
            starts[side, lanes, None] + positions,
            -1,
        )
        return symbols[np.where(positions < 0, -2, indices)]

    distances = lengths[0] - lengths[1]
    bit_idx = np.arange(8 * n_bytes + 8)
    n_above = (8 * n_bytes - 1 - distances) // 2
    target_diagonal = n_above + distances
    is_above = bit_idx < n_above[:, None]
    in_band = np.broadcast_to(bit_idx < 8 * n_bytes, is_above.shape)
    state = np.packbits(
        [in_band & ~is_above, is_above, in_band, bit_idx == target_diagonal[:, None]],
        axis=2,
        bitorder="little",
    )
    lanes, step = np.arange(len(pairs)), 0
    while len(lanes):
        n_steps = max(min(_STEPS, lengths[1, lanes].max() - step), 1)
        rows = read_symbols(
            0,
            lanes,
            step - n_above[lanes, None] + np.arange(n_steps + len(bit_idx) - 1),
        )
        columns = read_symbols(1, lanes, step + np.arange(n_steps))
        matches = np.equal(
            sliding_window_view(rows, len(bit_idx), axis=1).swapaxes(0, 1),
            columns.T[:, :, None],
            order="C",
        )
        *state[:2], zero_delta_counts = _advance_bit_vectors(
            np.packbits(matches, bitorder="little").reshape(n_steps, -1), state
        )
        byte_idx, shift = np.divmod(target_diagonal[lanes], 8)
        low, high = (
            zero_delta_counts[np.arange(len(lanes)), byte_idx + offset].astype(np.int64)
            for offset in (0, 1)
        )
        distances[lanes] += n_steps - ((high << 8 | low) >> shift)
        step += n_steps
        is_active = (distances[lanes] <= limits[lanes]) & (step < lengths[1, lanes])
        lanes, state = lanes[is_active], state[:, is_active]
    return distances <= limits


def _advance_bit_vectors(
    match_masks: np.ndarray, state: np.ndarray
) -> list[np.ndarray]:
    """Return the last column's +1 and -1 vertical delta vectors, and the count of zero deltas on the target diagonal."""
    vp, vn, band_mask, target_mask = (
        int.from_bytes(lanes.tobytes(), "little") for lanes in state
    )
    zero_delta_counts = 0
    for column in match_masks:
        eq = int.from_bytes(column.tobytes(), "little")
        d0 = (((eq & vp) + vp) ^ vp | eq | vn) & band_mask
        hp = vn | (d0 | vp) ^ band_mask
        d0_shifted = d0 >> 1
        vp, vn = d0 & vp | (d0_shifted & band_mask | hp) ^ band_mask, d0_shifted & hp
        zero_delta_counts += d0 & target_mask
    packed = (
        value.to_bytes(state[0].size, "little") for value in (vp, vn, zero_delta_counts)
    )
    return [np.frombuffer(value, np.uint8).reshape(state[0].shape) for value in packed]
