"""Per-block kernels for sparse matrix multiplication; see :mod:`tastemate.operators.products`."""

from collections import ChainMap
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tastemate.kernels.scoring import ScoringSpec

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, np.ndarray]

# Multiplications per slice, small enough to fit in the CPU cache.
SLICE_PRODUCTS = 200_000

# Minimum number of truncated lists at which their terms are summed by matrix multiplication.
_MANY_TRUNCATED_LISTS = 4

# Contribution of a left and a right value with the same key to each aggregate of their cell.
TERMS = {
    "dot": np.multiply,
    "left_mass": lambda left, right: np.abs(left),
    "right_mass": lambda left, right: np.abs(right),
    "n_terms": lambda left, right: np.ones(len(left)),
}

# Column names of the summary statistics.
STATS_COLUMNS = (
    "n_common",
    "n_pairs",
    "n_positive",
    "n_negative",
    "score_sum",
    "score_mass",
)


class RowReducer(NamedTuple):
    """A ``reduce`` function over all records of complete rows, with its input column ``names`` and output ``schema``."""

    reduce: Callable[[pa.RecordBatch], pa.RecordBatch]
    names: Sequence[str]
    schema: str


class ProductRequest(NamedTuple):
    """Specification of the output of a sparse matrix product.

    Attributes:
        scoring: Computes each cell's ``score``. Cells without a score are dropped.
        columns: Output columns: aggregates, ``score``, ``variant``, ``place``, or columns of the input entries.
            Truncated lists add ``cut_score``, the score of two distinct users based on those lists alone.
        k: If set, rank the cells of each row by descending score, then ascending column, store the rank in
            ``place`` and keep only the top ``k``.
        probing: Emit one record per probe and right entry with the same key whose cell is retained.
        combine: A right column for which only the score-weighted mean per probe is needed. A task may then
            pre-aggregate a probe's records into one, whose score is the sum of their absolute scores.
        tally: Also emit ``STATS_COLUMNS`` records, which aggregate the cells above the diagonal by ``n_terms``.
            Several records may share the same value. If ``columns`` is empty, these are the only output.
        probed: Right columns used only in probe results. They are shuffled only to blocks with matching probes.
        digest: Reducer for probes when ``k`` is set. A task that holds complete rows emits its output instead of their records.
    """

    scoring: ScoringSpec
    columns: Sequence[str]
    k: int | None = None
    probing: bool = False
    combine: str | None = None
    tally: bool = False
    probed: Sequence[str] = ()
    digest: RowReducer | None = None


class Cells(dict):
    """Lazily loaded arrays with one value per cell. Aggregates include the terms of truncated lists.

    ``cut_dot`` is an optional fast path for the dot product of those lists that avoids iterating over them.
    """

    def __init__(
        self,
        fetch: Callable[[str], np.ndarray],
        n_cut_lists: int,
        cut_dot: Callable | None = None,
    ):
        super().__init__()
        self.fetch = fetch
        self.n_cut_lists = n_cut_lists
        self.cut_dot = cut_dot

    def __missing__(self, name: str) -> np.ndarray:
        values = self.fetch(name)
        if name == "dot" and self.cut_dot:
            return self.setdefault(name, values + self.cut_dot())
        for list_idx in range(self.n_cut_lists if name in TERMS else 0):
            left = self.fetch(f"left_cut_{list_idx}")
            right = self.fetch(f"right_cut_{list_idx}")
            values = values + np.where(
                np.isnan(left) | np.isnan(right), 0.0, TERMS[name](left, right)
            )
        self[name] = values.astype(np.int64) if name == "n_terms" else values
        return self[name]

    def as_strangers(self, mask: np.ndarray | bool) -> ChainMap:
        """Return a view in which masked cells have a ``col`` different from their ``row``, so they are not self-pairs."""
        return ChainMap({"col": np.where(mask, ~self["row"], self["col"])}, self)

    def cut_terms_only(self) -> "Cells":
        return Cells(
            lambda name: (
                np.zeros(len(self["row"])) if name in TERMS else self.fetch(name)
            ),
            self.n_cut_lists,
        )


class Block:
    """Complete rows of the left matrix, with the right matrix's posting lists for their keys.

    ``starts`` and ``lengths`` locate the posting list of each left entry. A row's entries are sorted by key and its
    terms are summed in that order, so both directions of a pair produce exactly the same sum.
    """

    def __init__(
        self, left: Columns, right: Columns, starts: np.ndarray, lengths: np.ndarray
    ):
        self.left = left
        self.right = right
        self.starts = starts
        self.lengths = lengths
        self.row_no = pd.factorize(self.left["row"])[0]
        self.col_no = pd.factorize(self.right["col"], sort=True)[0]
        if "stand_in" in self.right:
            self.col_no = pd.factorize(
                (self.col_no << 32) + self.right["stand_in"], sort=True
            )[0]
        self.is_probe = np.isnan(self.left["left_value"])
        self.has_pointers = np.isnan(self.right["right_value"]).any()
        self.rows = _select_one_per_group(
            self.left, self.row_no, np.flatnonzero(~self.is_probe)
        )
        self.cols = _select_one_per_group(self.right, self.col_no)

    @classmethod
    def of_lists(cls, batches: Batches) -> "Block":
        """Build a block from batches of left entries and posting lists. Posting lists have a null ``row``."""
        table = pa.Table.from_batches(batches)
        packed_columns = [
            field.name
            for field in table.schema
            if pa.types.is_list(field.type) or field.name == "col"
        ]
        left = table.select(
            [
                name
                for name in table.column_names
                if name not in (*packed_columns, "id_bytes")
            ]
        )
        left = left.filter(table["row"].is_valid()).sort_by(
            [("row", "ascending"), ("key", "ascending")]
        )
        postings = table.filter(table["row"].is_null()).sort_by("key")
        left = {name: left[name].to_numpy() for name in left.column_names}
        ids, counts = _flatten_column_ids(postings)
        right = {
            name: ids if name == "col" else _flatten_values(postings[name], counts)
            for name in packed_columns
        }

        offsets = np.append(0, counts.cumsum())
        keys = postings["key"].to_numpy()
        starts = offsets[keys.searchsorted(left["key"])]
        return cls(
            left,
            right,
            starts,
            offsets[keys.searchsorted(left["key"], side="right")] - starts,
        )

    def cut_vectors(self, n_cut_lists: int) -> list[np.ndarray] | None:
        """Return the truncated-list values as row and column matrices, or None if lists are few or any value is infinite."""
        if n_cut_lists < _MANY_TRUNCATED_LISTS:
            return None
        sides = {"left": self.rows, "right": self.cols}
        vectors = [
            np.column_stack([arrays[f"{side}_cut_{n}"] for n in range(n_cut_lists)])
            for side, arrays in sides.items()
        ]
        return (
            None
            if any(np.isinf(side).any() for side in vectors)
            else [np.nan_to_num(side) for side in vectors]
        )

    def slices(self) -> Iterator["Slice"]:
        """Split the block into slices of complete rows with about ``SLICE_PRODUCTS`` multiplications each."""
        row_starts = np.flatnonzero(np.diff(self.row_no, prepend=-1))
        slice_idx = (self.lengths.cumsum() - self.lengths)[row_starts] // SLICE_PRODUCTS
        bounds = np.append(
            row_starts[np.diff(slice_idx, prepend=-1) > 0], len(self.row_no)
        )
        return (
            Slice(self, np.arange(start, end))
            for start, end in pairwise(bounds)
            if self.lengths[start:end].any()
        )


class Slice:
    """A range of left entries joined to the right entries on key, with terms ordered before probes."""

    def __init__(self, block: Block, entries: np.ndarray):
        first_row, last_row = block.row_no[entries[[0, -1]]]
        terms = entries[~block.is_probe[entries]]
        self.block = block
        self.probes = entries[block.is_probe[entries]]
        entries = np.append(terms, self.probes)
        lengths = block.lengths[entries]
        n_cols = len(block.cols["col"])

        right_idx = np.repeat(
            block.starts[entries] - lengths.cumsum() + lengths, lengths
        )
        right_idx += np.arange(len(right_idx))
        codes = np.repeat((block.row_no[entries] - first_row) * n_cols, lengths)
        codes += block.col_no[right_idx]
        codes, cell_idx = _unique_with_inverse(
            codes, (last_row - first_row + 1) * n_cols
        )
        self.first_row = first_row
        self.row_no = codes // n_cols
        self.col_no = codes - self.row_no * n_cols

        self.left_values = np.repeat(
            block.left["left_value"][terms], block.lengths[terms]
        )
        self.term_cell, self.probe_cell = np.split(cell_idx, [len(self.left_values)])
        term_right, self.probe_right = np.split(right_idx, [len(self.left_values)])
        self.right_values = block.right["right_value"][term_right]

    def fetch(self, name: str) -> np.ndarray:
        if name in TERMS:
            terms = TERMS[name](self.left_values, self.right_values)
            if self.block.has_pointers:
                terms = np.where(np.isnan(self.right_values), 0.0, terms)
            return np.bincount(self.term_cell, terms, len(self.row_no)).astype(
                float, copy=False
            )
        if name in self.block.rows:
            return self.block.rows[name][self.first_row :][self.row_no]
        return self.block.cols[name][self.col_no]

    def cut_dot(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute each cell's dot product from the :meth:`Block.cut_vectors` matrices."""
        row_starts = np.flatnonzero(np.diff(self.row_no, prepend=-1))
        rows = zip(
            left[self.first_row + self.row_no[row_starts]],
            np.split(self.col_no, row_starts[1:]),
            strict=True,
        )
        return np.concatenate(
            [right.take(cols, axis=0) @ vector for vector, cols in rows]
        )

    def answer_probes(
        self, cells: Cells, mask: np.ndarray, request: ProductRequest
    ) -> pa.RecordBatch:
        block = self.block
        matches = np.flatnonzero(mask[self.probe_cell])
        left_idx = np.repeat(self.probes, block.lengths[self.probes])[matches]
        right_idx, cell_idx, aggregated = (
            self.probe_right[matches],
            self.probe_cell[matches],
            {},
        )
        if request.combine:
            score = cells["score"][cell_idx]
            probe_starts = np.flatnonzero(np.diff(left_idx, prepend=-1))
            weight = np.add.reduceat(np.abs(score), probe_starts)
            weighted_sum = np.add.reduceat(
                score * block.right[request.combine][right_idx], probe_starts
            )
            aggregated = {"score": weight, request.combine: weighted_sum / weight}
            left_idx, right_idx, cell_idx = (
                left_idx[probe_starts],
                right_idx[probe_starts],
                cell_idx[probe_starts],
            )

        def get_column(name: str) -> np.ndarray:
            if name in block.left:
                return block.left[name][left_idx]
            return (
                block.right[name][right_idx]
                if name in block.right
                else cells[name][cell_idx]
            )

        return pa.record_batch(
            {name: get_column(name) for name in request.columns} | aggregated
        )


def _flatten_column_ids(postings: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated ids of all posting lists and the length of each list."""
    if "id_bytes" not in postings.column_names:
        return (
            pc.list_flatten(postings["col"]).to_numpy(),
            pc.list_value_length(postings["col"]).to_numpy(),
        )
    return unpack_ids(postings["col"], postings["id_bytes"])


def unpack_ids(packed: pa.Array, id_bytes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode lists of big-endian ids of the given byte widths into concatenated ids and list lengths."""
    widths = id_bytes.to_numpy().astype(np.int64)
    counts = pc.binary_length(packed).to_numpy() // widths
    data = b"".join([*packed.to_numpy(zero_copy_only=False), bytes(8)])
    widths = widths.repeat(counts)
    words = np.ndarray(len(data) - 7, ">u8", data, strides=1)[widths.cumsum() - widths]
    return (words >> (64 - 8 * widths).view(np.uint64)).view(np.int64), counts


def _flatten_values(lists: pa.ChunkedArray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the values of all lists, zero-filling those that were sent empty."""
    flattened = pc.list_flatten(lists).to_numpy()
    if len(flattened) == counts.sum():
        return flattened
    values = np.zeros(counts.sum())
    values[np.repeat(pc.list_value_length(lists).to_numpy() > 0, counts)] = flattened
    return values


def _select_one_per_group(
    entries: dict[str, np.ndarray], group_idx: np.ndarray, *preferred: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the values of one entry per group, chosen from the ``preferred`` positions where possible."""
    selected_idx = np.empty(group_idx.max(initial=-1) + 1, np.int64)
    for positions in (np.arange(len(group_idx)), *preferred):
        selected_idx[group_idx[positions]] = positions
    return {name: values[selected_idx] for name, values in entries.items()}


def _unique_with_inverse(
    codes: np.ndarray, domain_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.unique`` with the inverse, using a lookup table for dense codes and a single sort otherwise."""
    if domain_size <= 8 * len(codes):
        is_present = np.zeros(domain_size, bool)
        position = np.empty(domain_size, np.int64)
        is_present[codes] = True
        distinct = np.flatnonzero(is_present)
        position[distinct] = np.arange(len(distinct))
        return distinct, position[codes]
    sorted_codes, order = stable_sort_with_indices(codes)
    is_first = np.append(True, sorted_codes[1:] != sorted_codes[:-1])
    position = np.empty_like(codes)
    position[order] = is_first.cumsum() - 1
    return sorted_codes.compress(is_first), position


def stable_sort_with_indices(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative codes and return their original indices too. Packing those into the low bits is faster than argsort."""
    index_bits = len(codes).bit_length()
    if int(codes.max(initial=0)).bit_length() + index_bits > 63:
        order = codes.argsort(kind="stable")
        return codes[order], order
    packed = codes << index_bits
    packed |= np.arange(len(codes))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def places(
    row_idx: np.ndarray, score: np.ndarray, k: int, population: int | None
) -> np.ndarray:
    """Return each cell's rank in its row, or 0 outside the top ``k``. Cells must be sorted by row, then tie-break order."""
    row_offsets = row_idx.searchsorted(np.arange(row_idx[-1] + 2))
    if population is not None and population - np.diff(row_offsets).max() >= k:
        candidates = np.flatnonzero(score > 0)
        population = None
    else:
        candidates = np.flatnonzero(~np.isnan(score))
    counts = np.diff(candidates.searchsorted(row_offsets))
    if len(candidates) > 2 * np.minimum(counts, k).sum():
        # Find each row's cutoff with one sort on an approximate key, then sort only the remaining cells exactly.
        rows = row_idx[candidates]
        scores = score[candidates]
        approx_key = rows * (2 * np.ptp(scores) + 1) - scores
        cutoff = np.sort(approx_key)[
            counts.cumsum() - counts + np.minimum(counts, k) - 1
        ]
        candidates = candidates.compress(approx_key <= cutoff[rows])
    score_rank = np.unique(-score[candidates], return_inverse=True)[1]
    rows = row_idx[candidates]
    ranks = (
        np.arange(1, len(candidates) + 1) - candidates.searchsorted(row_offsets)[rows]
    )
    candidates = candidates[
        stable_sort_with_indices(rows * len(candidates) + score_rank)[1]
    ]
    if population is not None:
        ranks += np.where(score[candidates] < 0, population - counts[rows], 0)
    cell_ranks = np.zeros(len(score), np.int64)
    cell_ranks[candidates] = np.where(ranks <= k, ranks, 0)
    return cell_ranks


def iter_score_variants(
    cells: Cells, scoring: ScoringSpec, columns: Sequence[str]
) -> Iterator[np.ndarray]:
    """For each variant, set the cells' ``score`` and ``variant`` in place and yield a mask of the scored cells."""
    # A placeholder reuses one column's id but represents many columns, so it is never a self-pair.
    is_placeholder = cells["stand_in"] > 0 if cells.n_cut_lists else None
    with np.errstate(invalid="ignore", divide="ignore"):
        scores = {
            "score": scoring.score(
                cells if is_placeholder is None else cells.as_strangers(is_placeholder)
            )
        }
        if "cut_score" in columns:
            scores["cut_score"] = np.nan_to_num(
                scoring.score(cells.cut_terms_only().as_strangers(True))
            )
            scores["score"] = np.nan_to_num(scores["score"])
    if is_placeholder is not None:
        # Omitted negative scores would also shift ranks, so rank their placeholders right after the positive scores.
        scores["score"] = np.where(
            is_placeholder & (scores["score"] < 0), 1e-300, scores["score"]
        )
    for variant in range(scoring.n_variants):
        cells.update(
            {name: np.atleast_2d(values)[variant] for name, values in scores.items()}
        )
        cells["variant"] = np.broadcast_to(variant, cells["score"].shape)
        yield ~np.isnan(cells["score"])


def _compute_cell_stats(cells: Cells) -> pa.RecordBatch:
    indices = np.flatnonzero((cells["row"] < cells["col"]) & (cells["n_terms"] > 0))
    n_terms = cells["n_terms"][indices]
    score = np.nan_to_num(cells["score"][indices])
    n_common = np.flatnonzero(np.bincount(n_terms))
    counts = [
        np.bincount(n_terms, mask)[n_common].astype(np.int64)
        for mask in (None, score > 0, score < 0)
    ]
    sums = [
        np.bincount(n_terms, values)[n_common].astype(float)
        for values in (score, np.abs(score))
    ]
    return pa.record_batch([n_common, *counts, *sums], list(STATS_COLUMNS))


def make_block_multiplier(
    request: ProductRequest, n_cut_lists: int, schema: pa.Schema
) -> Callable[[Batches], Batches]:
    """Return a function that computes the requested product for one block. Missing columns are filled with nulls."""

    def process_slice(
        block_slice: Slice, cut_vectors: list[np.ndarray] | None
    ) -> Batches:
        cells = Cells(
            block_slice.fetch,
            n_cut_lists,
            cut_vectors and partial(block_slice.cut_dot, *cut_vectors),
        )
        for mask in iter_score_variants(cells, request.scoring, request.columns):
            if request.tally:
                yield _compute_cell_stats(cells)
            if request.k is not None:
                ranks = places(
                    block_slice.row_no,
                    cells["score"],
                    request.k,
                    request.scoring.population,
                )
                cells["place"], mask = ranks, ranks > 0
            if request.probing:
                yield from apply_row_reducer(
                    block_slice.answer_probes(cells, mask, request), request
                )
            elif request.columns:
                yield select_cells(cells, mask, request.columns)

    def multiply(batches: Batches) -> Batches:
        block = Block.of_lists(batches)
        cut_vectors = block.cut_vectors(n_cut_lists)
        yield from (
            padded(batch, schema)
            for block_slice in block.slices()
            for batch in process_slice(block_slice, cut_vectors)
        )

    return multiply


def make_cell_scorer(
    scoring: ScoringSpec, columns: Sequence[str], n_cut_lists: int
) -> Callable[[Batches], Batches]:
    """Return a function that scores cells already aggregated by Spark."""

    def score_batch(batch: pa.RecordBatch) -> Batches:
        cells = Cells(
            lambda name: batch[name].to_numpy(zero_copy_only=False), n_cut_lists
        )
        return (
            select_cells(cells, mask, columns)
            for mask in iter_score_variants(cells, scoring, columns)
        )

    return lambda batches: (
        scored for batch in batches for scored in score_batch(batch)
    )


def apply_row_reducer(batch: pa.RecordBatch, request: ProductRequest) -> Batches:
    """Apply the request's reducer to a batch of complete rows, or yield the batch unchanged if there is no reducer."""
    if not request.digest:
        yield batch
    elif len(batch):
        yield request.digest.reduce(batch.rename_columns(request.digest.names))


def select_cells(
    cells: Columns, mask: np.ndarray, columns: Sequence[str]
) -> pa.RecordBatch:
    indices = np.flatnonzero(mask)
    return pa.record_batch({name: cells[name][indices] for name in columns})


def padded(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """Align the batch to the columns of ``schema``, filling missing columns with nulls."""
    missing = {
        f.name: pa.nulls(len(batch), f.type)
        for f in schema
        if f.name not in batch.column_names
    }
    return pa.record_batch(
        dict(zip(batch.column_names, batch.columns)) | missing
    ).select(schema.names)
