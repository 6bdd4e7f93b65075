"""Top-k search for one tile of :mod:`tastemate.operators.walk`: rows against the columns' sorted posting lists."""

from collections.abc import Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemate.kernels.scoring import AdditiveMeasure, Score

# Output schema. ``work``, the number of entries read for a row, is reported on its top-ranked result.
FOUND = (
    "row bigint, col bigint, score double, n_terms bigint, place bigint, work bigint"
)

# A posting list is scanned in steps that end at these fractions of its length.
_STOPS = np.array([0, 1 / 256, 1 / 64, 1 / 16, 1 / 8, 1 / 4, 1 / 2, 3 / 4, 1])

# A scan stops once the unread entries can add at most this fraction of the threshold. Any value up to 1 is exact. Lower
# values scan further and leave fewer columns to score, so a tile scales it down as its columns get longer.
_SLACK = 0.6

# To set a threshold, ``_TRIED * k + _SPARE`` columns are scored.
_TRIED, _SPARE = 2, 4

# A row seeds its threshold before scanning only if that reads less than this fraction of the entries in its lists.
_HEADS_SHARE = 1 / 4

# Upper bounds are stored in single precision to fit in the CPU cache. This margin is added to each term and exceeds
# the worst-case rounding error.
_MARGIN = 2.0**-20

# A row also scans its opposite-sign lists if the average column appears in more than this many of them. Its upper
# bounds would otherwise be too loose to prune much.
_MANY_OBJECTIONS = 2

# A column is scanned in full unless it is over this many times as long as the row, in which case the row's keys are
# looked up in it by binary search.
_LONG_COLUMN = 8

# Approximate limits on the rows, row entries and posting list entries per batch, and on the entries scored at once.
_SQUAD_ROWS = 128
_SQUAD_ENTRIES = 4096
_SQUAD_REACH = 4_000_000
_SCORED_AT_ONCE = 65_536


def search_tile(
    score: Score, additive: AdditiveMeasure, k: int, rows: pa.Table, columns: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Find each row's top ``k`` columns among those whose score is positive and meets its threshold, ``bar``."""
    tile = Tile(rows, columns, score, additive, k)
    return (RowBatch(tile, row_slice).search() for row_slice in tile.squads())


class SparseVectors:
    """An ``id, size, keys, values`` table in CSR layout, restricted to the given sorted keys and in their order."""

    def __init__(self, table: pa.Table, shared_keys: pa.Array):
        keys, values = (table[name].combine_chunks() for name in ("keys", "values"))
        key_no = pc.index_in(keys.flatten(), shared_keys)
        self.id = table["id"].to_numpy()
        self.size = table["size"].to_numpy()
        self.key_no, self.value, self.owner = (
            column.filter(key_no.is_valid()).to_numpy()
            for column in (key_no, values.flatten(), keys.value_parent_indices())
        )
        self.starts = self.owner.searchsorted(np.arange(len(table) + 1))
        self.lengths = np.diff(self.starts)

    def listed(
        self, first: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the relative vector index, posting list and weight of each non-zero entry in a range of vectors.

        Each key has one posting list per sign.
        """
        indices = self.starts[first] + np.flatnonzero(
            self.value[self.starts[first] : self.starts[stop]]
        )
        vector_no = self.owner[indices]
        value = self.value[indices]
        return (
            vector_no - first,
            2 * self.key_no[indices] + (value < 0),
            np.abs(value) / self.size[vector_no],
        )


class Tile:
    """Rows with their score thresholds, and columns as both vectors and posting lists sorted by descending weight."""

    def __init__(
        self,
        rows: pa.Table,
        columns: pa.Table,
        score: Score,
        additive: AdditiveMeasure,
        k: int,
    ):
        keys = pa.array(
            np.intersect1d(
                *(pc.unique(pc.list_flatten(side["keys"])) for side in (rows, columns))
            )
        )
        self.rows = SparseVectors(rows, keys)
        self.columns = SparseVectors(columns, keys)
        self.bars = rows["bar"].to_numpy()
        self.score = score
        self.additive = additive
        self.k = k
        self.n_keys = len(keys)
        self.codes = self.columns.owner * self.n_keys + self.columns.key_no
        self.n_tried = _TRIED * k + _SPARE

        col_no, list_no, weight = self.columns.listed(0, len(columns))
        order = np.argsort(-weight)
        order = order[
            np.sort(list_no[order].astype(np.int64) << 32 | np.arange(len(order)))
            & 2**32 - 1
        ]
        self.list_starts = list_no[order].searchsorted(np.arange(2 * self.n_keys + 1))
        self.list_lengths = np.diff(self.list_starts)
        self.members = col_no[order].astype(np.int32)
        self.weights = np.nextafter(weight[order].astype(np.float32), np.float32(2))
        self.mean_length = max(len(col_no) / max(len(columns), 1), 1)
        self.slack = _SLACK / self.mean_length**0.5

        # Accumulator reused for each row. The per-lane maxima give a cheap cutoff for the top ``n_tried`` sums.
        n_lanes = 4 * self.n_tried
        self.lanes = np.zeros((len(columns) // n_lanes + 1, n_lanes), np.float32)

    def squads(self) -> Iterator[slice]:
        row, list_no, _ = self.rows.listed(0, len(self.bars))
        n_postings = np.bincount(row, self.list_lengths[list_no], len(self.bars))
        costs = np.maximum(
            np.maximum(self.rows.lengths / _SQUAD_ENTRIES, n_postings / _SQUAD_REACH),
            1 / _SQUAD_ROWS,
        )
        return (
            row_slice
            for row_slice in _chunk_by_budget(costs)
            if n_postings[row_slice].any()
        )

    def walk(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        weights: np.ndarray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        """Return each column's *partial sum* for a row: what the list prefixes add beyond the bounds on their tails."""
        prefixes = list(map(slice, starts.tolist(), (starts + lengths).tolist()))
        contributions = self.additive.share(
            weights.repeat(lengths),
            np.concatenate([self.weights[prefix] for prefix in prefixes]),
        )
        contributions -= (bounds - _MARGIN).repeat(lengths)
        sums = self.lanes.ravel()
        sums.fill(0)
        np.add.at(
            sums,
            np.concatenate([self.members[prefix] for prefix in prefixes]),
            contributions,
        )
        return sums


class RowBatch:
    """Consecutive rows that are searched together. Only the list scans run row by row; the rest is vectorized."""

    def __init__(self, tile: Tile, rows: slice):
        self.tile = tile
        self.first = rows.start
        self.n_rows = rows.stop - rows.start
        self.row, self.list_no, self.weight = tile.rows.listed(rows.start, rows.stop)
        self.bars, self.work, self.scored = (
            tile.bars[rows].copy(),
            np.zeros(self.n_rows),
            np.array([-1]),
        )
        self.best = {
            name: np.empty(0, np.int64) for name in ("row_no", "col", "n_terms")
        } | {"score": np.empty(0)}

        # Store the rows as a dense matrix over their own keys. All other keys map to slot 0, which stays NaN.
        entries = slice(tile.rows.starts[rows.start], tile.rows.starts[rows.stop])
        keys = np.unique(tile.rows.key_no[entries])
        self.slots = np.zeros(tile.n_keys, np.int64)
        self.slots[keys], self.values = np.arange(1, len(keys) + 1), np.full(
            (self.n_rows, len(keys) + 1), np.nan
        )
        cells = (
            tile.rows.owner[entries] - self.first,
            self.slots[tile.rows.key_no[entries]],
        )
        self.values[cells] = tile.rows.value[entries]

    def search(self) -> pa.RecordBatch:
        """Seed the thresholds, scan as far as they require, then fully rescan the few rows that remain unresolved."""
        same_sign_lengths, opposite_sign_lengths = (
            self.tile.list_lengths[self.list_no ^ sign] for sign in (0, 1)
        )
        self._try_heads(same_sign_lengths)
        scan_opposite = self._per_row(opposite_sign_lengths) > _MANY_OBJECTIONS * len(
            self.tile.columns.id
        )
        lengths, bounds = self._plan(same_sign_lengths)
        needs_rescan = self._walk(
            lengths,
            opposite_sign_lengths * scan_opposite[self.row],
            bounds,
            is_last=False,
        )[self.row]
        self._walk(
            same_sign_lengths * needs_rescan,
            opposite_sign_lengths * needs_rescan,
            np.zeros(len(bounds)),
            is_last=True,
        )

        row_no = self.best["row_no"]
        rank = _rank_within_groups(self.best["row_no"])
        results = {"row": self.tile.rows.id[self.first + row_no]} | {
            name: self.best[name] for name in ("col", "score", "n_terms")
        }
        return pa.record_batch(
            results
            | {"place": rank, "work": self.work[row_no].astype(np.int64) * (rank == 1)}
        )

    def _per_row(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, values, self.n_rows)

    def _try_heads(self, lengths: np.ndarray) -> None:
        """Seed missing thresholds by scoring the first columns of each row's lists, favouring its highest weights."""
        tile = self.tile
        importance = self.weight**2 + _MARGIN
        n_columns = len(self.tile.columns.id)
        head_lengths = np.ceil(
            _TRIED * tile.k * importance / self._per_row(importance)[self.row]
        ).astype(np.int64)
        should_seed = (self.bars == 0) & (
            self._per_row(head_lengths) * tile.mean_length
            < _HEADS_SHARE * self._per_row(lengths)
        )
        head_lengths = np.minimum(head_lengths, lengths) * should_seed[self.row]
        heads = tile.members[
            _concat_ranges(tile.list_starts[self.list_no], head_lengths)
        ]
        self._score(
            *np.divmod(
                np.unique_counts(
                    self.row.repeat(head_lengths) * n_columns + heads
                ).values,
                n_columns,
            )
        )

    def _plan(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each list's scan length and an upper bound on what its unread tail can add for one column.

        Each row prioritizes the steps that reduce its bounds most per entry read, looking ahead to later steps.
        """
        tile = self.tile
        lists = np.arange(len(lengths))
        n_steps = len(_STOPS) - 1
        stops = np.ceil(_STOPS[:, None] * lengths).astype(np.int64)
        next_weights = tile.weights.take(
            tile.list_starts[self.list_no] + stops, mode="clip"
        )
        bounds = tile.additive.share(
            self.weight, np.where(stops < lengths, next_weights, 0)
        )
        max_slopes = np.zeros((n_steps, len(lists)))
        for n in range(1, len(_STOPS)):
            slopes = (bounds[:-n] - bounds[n:]) / np.maximum(stops[n:] - stops[:-n], 1)
            np.maximum(max_slopes[: len(slopes)], slopes, out=max_slopes[: len(slopes)])

        # Skip steps, lowest priority first and from the end of each list, while the bound stays within the slack.
        priority, reductions = (
            steps[::-1].T.ravel()
            for steps in (np.minimum.accumulate(max_slopes), -np.diff(bounds, axis=0))
        )
        row = self.row.repeat(n_steps)
        order = np.argsort(row + priority / (2 * priority.max() + 1), kind="stable")
        skipped_bound = np.append(0, reductions[order].cumsum())
        budget = tile.slack * tile.additive.needed(self.bars) - _MARGIN
        is_scanned = (
            skipped_bound[1:]
            >= (skipped_bound[row.searchsorted(np.arange(self.n_rows))] + budget)[row]
        )
        depths = np.bincount(order[is_scanned] // n_steps, minlength=len(lists))
        return stops[depths, lists], bounds[depths, lists]

    def _walk(
        self,
        same_sign_lengths: np.ndarray,
        opposite_sign_lengths: np.ndarray,
        bounds: np.ndarray,
        is_last: bool,
    ) -> np.ndarray:
        """Scan the list prefixes and score the columns whose upper bound (partial sum plus tails) meets the threshold.

        Except on the last pass, each row speculates that its threshold will reach the lowest of its top partial sums,
        and prunes columns with an upper bound below that. Returns a mask of the rows where the speculation failed.
        """
        tile = self.tile
        lengths = np.column_stack([same_sign_lengths, opposite_sign_lengths])
        indices, sign = np.nonzero(lengths)
        starts = tile.list_starts[self.list_no[indices] ^ sign]
        lengths = lengths[indices, sign]
        tail_bounds = self._per_row(bounds)
        weights, bounds = np.float32(
            [self.weight[indices] * (1 - 2 * sign), bounds[indices] * (1 - sign)]
        )
        offsets = self.row[indices].searchsorted(np.arange(self.n_rows + 1))
        speculative_cutoffs = tile.additive.needed(self.bars)
        active_rows = np.flatnonzero(np.diff(offsets))
        top_cutoffs = np.zeros(self.n_rows)
        candidates = []
        for row in active_rows.tolist():
            span = slice(offsets[row], offsets[row + 1])
            sums = tile.walk(starts[span], lengths[span], weights[span], bounds[span])
            top_cutoffs[row] = np.partition(tile.lanes.max(axis=0), -tile.n_tried)[
                -tile.n_tried
            ]
            if not is_last:
                speculative_cutoffs[row] = max(
                    speculative_cutoffs[row],
                    top_cutoffs[row] - 2 * _MARGIN * (span.stop - span.start),
                )
            candidate_cols = np.flatnonzero(
                sums > max(float(speculative_cutoffs[row] - tail_bounds[row]), 0.0)
            )
            candidates.append((candidate_cols, sums[candidate_cols]))
        if candidates:
            row, (columns, sums) = active_rows.repeat(
                [len(cols) for cols, _ in candidates]
            ), map(np.concatenate, zip(*candidates))
            is_top = sums >= top_cutoffs[row]
            self._score(row[is_top], columns[is_top])
            is_remaining = ~is_top & (
                sums > (tile.additive.needed(self.bars) - tail_bounds)[row]
            )
            self._score(row[is_remaining], columns[is_remaining])
        self.work += self._per_row(same_sign_lengths + opposite_sign_lengths)
        return speculative_cutoffs > tile.additive.needed(self.bars)

    def _score(self, row_no: np.ndarray, columns: np.ndarray) -> None:
        """Score the unscored cells, keep each row's top ``k``, and raise its threshold once it has ``k`` results."""
        tile = self.tile
        codes = row_no * len(self.tile.columns.id) + columns
        is_new = self.scored.take(self.scored.searchsorted(codes), mode="clip") != codes
        if not is_new.any():
            return
        row_no, rows, columns = (
            row_no[is_new],
            self.first + row_no[is_new],
            columns[is_new],
        )
        self.scored = np.sort(np.append(self.scored, codes[is_new]), kind="stable")
        cells = {
            "row_no": row_no,
            "row": tile.rows.id[rows],
            "left_size": tile.rows.size[rows],
        }
        cells |= {
            "col": tile.columns.id[columns],
            "right_size": tile.columns.size[columns],
        }
        cells["dot"], cells["n_terms"] = self._totals(row_no, columns)
        cells["score"] = score = tile.score(cells).ravel()
        qualifying = np.flatnonzero((score >= self.bars[row_no]) & (score > 0))
        merged = {
            name: np.concatenate([values, cells[name][qualifying]])
            for name, values in self.best.items()
        }
        order = np.lexsort(
            (merged["col"], -merged["score"], merged["row_no"].astype(np.int16))
        )
        rank = _rank_within_groups(merged["row_no"][order])
        top_k = order[rank <= tile.k]
        kth = order[rank == tile.k]
        self.best = {name: values[top_k] for name, values in merged.items()}
        self.bars[merged["row_no"][kth]] = merged["score"][kth]

    def _totals(
        self, row_no: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute ``dot`` and ``n_terms``. Terms are summed in key order to match the full product exactly."""
        row_lengths = self.tile.rows.lengths[self.first + row_no]
        col_lengths = self.tile.columns.lengths[columns]
        dot = np.zeros(len(columns))
        n_terms = np.zeros(len(columns), np.int64)
        is_long = col_lengths > _LONG_COLUMN * row_lengths
        for compute_terms, mask, lengths in (
            (self._read, ~is_long, col_lengths),
            (self._look_up, is_long, row_lengths),
        ):
            cells = np.flatnonzero(mask)
            self.work += np.bincount(row_no[cells], lengths[cells], self.n_rows)
            for chunk in (
                cells[span]
                for span in _chunk_by_budget(lengths[cells] / _SCORED_AT_ONCE)
            ):
                matches, terms = compute_terms(
                    row_no[chunk], columns[chunk], lengths[chunk]
                )
                n_terms[chunk] = counts = np.diff(
                    matches.searchsorted(lengths[chunk].cumsum()), prepend=0
                )
                dot[chunk] = np.bincount(
                    np.arange(len(chunk)).repeat(counts), terms, len(chunk)
                )
        return dot, n_terms

    def _read(
        self, row_no: np.ndarray, columns: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the concatenated column entries that match a key of their row, and their products."""
        indices = _concat_ranges(self.tile.columns.starts[columns], lengths)
        flat_indices = self.slots.take(self.tile.columns.key_no.take(indices))
        flat_indices += (row_no * self.values.shape[1]).repeat(lengths)
        row_values = self.values.take(flat_indices)
        matches = np.flatnonzero(~np.isnan(row_values))
        return matches, row_values[matches] * self.tile.columns.value[indices[matches]]

    def _look_up(
        self, row_no: np.ndarray, columns: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`_read`, but match the rows' entries by binary search in their columns."""
        tile = self.tile
        indices = _concat_ranges(self.tile.rows.starts[self.first + row_no], lengths)
        codes = (columns * tile.n_keys).repeat(lengths) + tile.rows.key_no[indices]
        positions = tile.codes.searchsorted(codes)
        matches = np.flatnonzero(tile.codes.take(positions, mode="clip") == codes)
        return (
            matches,
            tile.rows.value[indices[matches]] * tile.columns.value[positions[matches]],
        )


def _chunk_by_budget(costs: np.ndarray) -> Iterator[slice]:
    """Split items into consecutive slices whose total cost exceeds 1 by less than the cost of their last item."""
    chunk_no = np.floor(costs.cumsum() - costs)
    return starmap(
        slice,
        pairwise([*np.flatnonzero(np.diff(chunk_no, prepend=-1)).tolist(), len(costs)]),
    )


def _rank_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return the 1-based rank of each item within its group. ``groups`` must be sorted in ascending order."""
    return _concat_ranges(1, np.bincount(groups))


def _concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    positions = (starts - lengths.cumsum() + lengths).repeat(lengths)
    positions += np.arange(len(positions))
    return positions
