"""Kernels over the user vectors shuffled to one block; see :mod:`tastemate.operators.visits`."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from tastemate.constants import DECIMALS
from tastemate.kernels.blocks import (
    SLICE_PRODUCTS,
    Batches,
    Block,
    Cells,
    ProductRequest,
    Slice,
    select_cells,
    apply_row_reducer,
    padded,
    places,
    stable_sort_with_indices,
    unpack_ids,
    iter_score_variants,
)
from tastemate.kernels.packing import build_list_array, pack_records, unpack_records
from tastemate.kernels.scoring import Score

INTEGER_COLUMNS = ("row", "col", "key", "variant", "n_terms", "place")

# The binary columns that a vector is serialized into for the shuffle, and the stored columns packed in each.
PAYLOAD_FIELDS = {
    "entries": ("keys", "kind_no", "kinds"),
    "riding": ("rider_no", "riders"),
}


def with_luggage(batches: Batches, columns: Sequence[str]) -> Batches:
    """Select ``columns`` from the stored vectors and append their serialized ``PAYLOAD_FIELDS``."""
    for batch in batches:
        keys, counts = unpack_ids(batch["keys"], batch["id_bytes"])
        batch = batch.drop_columns("keys").append_column(
            "keys", build_list_array(counts, keys)
        )
        packed = {
            name: pack_records(batch.select(fields).to_struct_array())
            for name, fields in PAYLOAD_FIELDS.items()
        }
        yield pa.record_batch({name: batch[name] for name in columns} | packed)


class BlockVectors:
    """The deserialized vectors of a block, sorted by id.

    A vector is *primary* in its ``main`` block and a *replica* in any other.

    Attributes:
        own: The entries and probes of the block's vectors, sorted by vector and key.
        right: Their entries plus the large users' entries attached to them, deduplicated.
        findings: The records that hold serialized partial results from :func:`findings` instead of a vector.
    """

    def __init__(self, batches: Batches, stored_schema: pa.Schema):
        received = pa.concat_batches(list(batches)).sort_by("col")
        self.records = records = received.filter(received["entries"].is_valid())
        self.findings = received.filter(received["entries"].is_null())
        self.block = received["block"][0].as_py()
        vectors, attached = (
            _unpack_payload(records[name].drop_null(), fields, stored_schema)
            for name, fields in PAYLOAD_FIELDS.items()
        )
        keys = vectors["keys"].flatten().to_numpy()
        counts = vectors["keys"].value_lengths().to_numpy()
        key_no, distinct_keys = pd.factorize(keys)
        self.n_keys = len(distinct_keys)
        self.ids = records["col"].to_numpy()
        self.mains = records["main"].to_numpy()
        values = _take_struct_fields(
            vectors["kinds"].values,
            _resolve_positions(vectors["kinds"], vectors["kind_no"]),
        )
        self.own = {
            "col": self.ids.repeat(counts),
            "main": self.mains.repeat(counts),
            "key": keys,
            "key_no": key_no,
        }
        self.own |= values
        self.is_probe = np.isnan(values["right_value"])

        has_attached = records["riding"].is_valid().to_numpy(zero_copy_only=False)
        list_no = np.full(self.n_keys, -1)
        list_no[key_no[has_attached.repeat(counts)]] = _resolve_positions(
            attached["riders"], attached["rider_no"]
        )
        attached_keys = np.flatnonzero(list_no >= 0)
        lists = attached["riders"].values.take(list_no[attached_keys])
        attached_entries = _take_struct_fields(lists.flatten(), slice(None)) | {
            "key_no": attached_keys[lists.value_parent_indices().to_numpy()]
        }
        self.right = {
            name: np.append(self.own[name][~self.is_probe], extra)
            for name, extra in attached_entries.items()
        }

    def scored(
        self,
        request: ProductRequest,
        left_columns: Sequence[str],
        with_guests: bool = False,
    ) -> Iterator[tuple[Slice, Cells]]:
        """Yield the scored cells of the block's rows, one slice and variant at a time.

        ``with_guests`` restricts the output to pairs of the block's vectors in which at least one is a replica.
        """
        for block_slice in self._block(request, left_columns, with_guests).slices():
            cells = Cells(block_slice.fetch, 0)
            for _ in iter_score_variants(cells, request.scoring, request.columns):
                yield block_slice, cells

    def reaches_bar(self, block_slice: Slice, cells: Cells) -> np.ndarray:
        """Return a mask of the cells whose score is positive and at least their row's threshold."""
        thresholds = (
            self.records["bars"].flatten().to_numpy().reshape(len(self.ids), -1)
        )
        rows = block_slice.block.rows["row"][block_slice.first_row :][
            : block_slice.row_no[-1] + 1
        ]
        threshold = thresholds[self.ids.searchsorted(rows), cells["variant"][0]][
            block_slice.row_no
        ]
        return (cells["score"] >= threshold) & (cells["score"] > 0)

    def _block(
        self, request: ProductRequest, left_columns: Sequence[str], with_guests: bool
    ) -> Block:
        is_left = self.own["is_left"] > 0
        if request.probing:
            is_active_probe = self.is_probe.copy()
            if request.k is None:
                is_active_probe[self.is_probe] = (
                    self.records["probe_blocks"].flatten().to_numpy() == self.block
                )
            is_left = is_active_probe | (
                is_left
                & pd.Index(self.own["col"]).isin(self.own["col"][is_active_probe])
            )
        aliased = self.own | {
            name.replace("right_", "left_"): values for name, values in self.own.items()
        }
        left = {
            name: aliased["col" if name == "row" else name][is_left]
            for name in left_columns
        }
        right = (
            {name: values[~self.is_probe] for name, values in self.own.items()}
            if with_guests
            else self.right
        )
        key_no = self.own["key_no"][is_left]
        sizes = np.bincount(right["key_no"], minlength=self.n_keys)
        sort_keys = right["key_no"]
        lengths = sizes[key_no]
        if with_guests:
            # Sort replicas first in each posting list, so that a primary vector only scans that prefix.
            is_primary = right["main"] == self.block
            n_replicas = np.bincount(sort_keys[~is_primary], minlength=self.n_keys)
            lengths = np.where(
                self.own["main"][is_left] == self.block, n_replicas[key_no], lengths
            )
            sort_keys = 2 * sort_keys + is_primary
        order = stable_sort_with_indices(sort_keys)[1]
        right = {
            name: values[order] for name, values in right.items() if name != "key_no"
        }
        return Block(left, right, (sizes.cumsum() - sizes)[key_no], lengths)


def _unpack_payload(
    packed: pa.Array, fields: Sequence[str], stored_schema: pa.Schema
) -> pa.RecordBatch:
    struct_type = pa.struct(
        [
            (
                name,
                (
                    pa.list_(pa.int64())
                    if name == "keys"
                    else stored_schema.field(name).type
                ),
            )
            for name in fields
        ]
    )
    return pa.RecordBatch.from_struct_array(unpack_records(packed, struct_type))


def _resolve_positions(dictionary: pa.ListArray, indices: pa.ListArray) -> np.ndarray:
    """Convert 1-based, per-record ``indices`` to positions in ``dictionary.values``."""
    starts = dictionary.offsets.to_numpy()[:-1] - 1
    return (
        starts.repeat(indices.value_lengths().to_numpy()) + indices.flatten().to_numpy()
    )


def _take_struct_fields(
    structs: pa.StructArray, indices: np.ndarray | slice
) -> dict[str, np.ndarray]:
    return {
        field.name: structs.field(field.name).to_numpy(zero_copy_only=False)[indices]
        for field in structs.type
    }


def with_bars(
    visitors: BlockVectors, request: ProductRequest, left_columns: Sequence[str]
) -> Batches:
    """Append the score thresholds as ``bars``: per variant, the block-local score at rank ``k``, or 0 if none."""
    thresholds = np.zeros((len(visitors.ids), request.scoring.n_variants))
    ids = pd.Index(visitors.ids)
    for block_slice, cells in visitors.scored(
        request._replace(probing=False), left_columns
    ):
        kth = np.flatnonzero(
            places(
                block_slice.row_no,
                cells["score"],
                request.k,
                request.scoring.population,
            )
            == request.k
        )
        thresholds[ids.get_indexer(cells["row"][kth]), cells["variant"][kth]] = cells[
            "score"
        ][kth]
    lists = pa.FixedSizeListArray.from_arrays(
        thresholds.ravel(), thresholds.shape[1]
    ).cast(pa.list_(pa.float64()))
    yield visitors.records.append_column("bars", lists)


def findings(
    visitors: BlockVectors, request: ProductRequest, left_columns: Sequence[str]
) -> Batches:
    """Yield the records to shuffle to the main blocks: primary vectors and each row's partial top-k results.

    Partial results only cover users whose main block differs from the row's. With probes, a cell is emitted once
    per probe that it matches.
    """
    yield visitors.records.filter(visitors.mains == visitors.block)
    result_type = _result_struct_type(request)
    columns = [
        "row",
        "score",
        *(
            field.name
            for field in result_type
            if field.name not in ("steps", "rest", "is_answer")
        ),
    ]
    for block_slice, cells in visitors.scored(request, left_columns, with_guests=True):
        is_candidate = visitors.reaches_bar(block_slice, cells)
        is_candidate[is_candidate] = (
            cells["main"][is_candidate]
            != visitors.mains[visitors.ids.searchsorted(cells["row"][is_candidate])]
        )
        in_top_k = (
            places(
                block_slice.row_no,
                np.where(is_candidate, cells["score"], np.nan),
                request.k,
                request.scoring.population,
            )
            > 0
        )
        if not in_top_k.any():
            continue
        if request.probing:
            matched = block_slice.answer_probes(
                cells, in_top_k, request._replace(columns=columns, combine=None)
            )
            # Cells that match no probe still count towards the ranking.
            in_top_k[block_slice.probe_cell] = False
            unmatched = padded(
                select_cells(cells, in_top_k, ("row", "score", "col")), matched.schema
            )
        else:
            matched = select_cells(cells, in_top_k, columns)
            unmatched = matched[:0]
        combined = pa.concat_batches([matched, unmatched])
        values = {name: combined[name].fill_null(0).to_numpy() for name in columns}
        # Encode scores as fixed-point plus a residual. A rounded score is then a small integer with a residual of 0.
        quantized = np.rint(values["score"] * 10.0**DECIMALS)
        values |= {
            "steps": quantized,
            "rest": values["score"] - quantized / 10.0**DECIMALS,
        }
        values["is_answer"] = (np.arange(len(combined)) < len(matched)).view(np.int8)
        vector_no, order = stable_sort_with_indices(
            visitors.ids.searchsorted(values["row"])
        )
        indices, counts = np.unique(vector_no, return_counts=True)
        fields = [
            pa.array(values[field.name][order]).cast(field.type)
            for field in result_type
        ]
        packed = pack_records(
            build_list_array(
                counts, pa.StructArray.from_arrays(fields, fields=list(result_type))
            )
        )
        routing_keys = {"block": visitors.mains[indices], "col": visitors.ids[indices]}
        yield pa.record_batch(
            routing_keys
            | {"variant": np.full(len(indices), cells["variant"][0]), "cells": packed}
        )


def _result_struct_type(request: ProductRequest) -> pa.StructType:
    """Return the struct type used to serialize a cell, or its probe result, for the shuffle."""
    extra_columns = [
        name
        for name in request.columns
        if name not in ("row", "variant", "score", "col", "place")
    ]
    ranking_fields = {
        "col": pa.int64(),
        "steps": pa.int32(),
        "rest": pa.float64(),
        "is_answer": pa.int8(),
    }
    return pa.struct(
        ranking_fields
        | {
            name: pa.int64() if name in INTEGER_COLUMNS else pa.float64()
            for name in extra_columns
        }
    )


def first_places(
    visitors: BlockVectors, request: ProductRequest, left_columns: Sequence[str]
) -> Batches:
    """Yield the final top-k results of the primary vectors.

    Merges their local cells, with each other and with the large users, and the partial results from :func:`findings`.
    """
    partial_row_ids = visitors.findings["col"].to_numpy()
    list_type = pa.list_(_result_struct_type(request))
    for block_slice, cells in visitors.scored(request, left_columns):
        # Every row has at least one cell: the one paired with itself.
        partials = visitors.findings[
            partial_row_ids.searchsorted(
                cells["row"][0]
            ) : partial_row_ids.searchsorted(cells["row"][-1], "right")
        ]
        partials = partials.filter(
            pa.array(partials["variant"].to_numpy() == cells["variant"][0])
        )
        lists = unpack_records(partials["cells"], list_type)
        remote, source = (
            _take_struct_fields(lists.values, slice(None)),
            lists.value_parent_indices().to_numpy(),
        )
        remote |= {
            "row": partials["col"].to_numpy()[source],
            "variant": partials["variant"].to_numpy()[source],
        }
        remote["score"] = remote["steps"] / 10.0**DECIMALS + remote["rest"]

        local = np.flatnonzero(visitors.reaches_bar(block_slice, cells))
        sort_columns = (
            np.append(cells[name][local], remote[name])
            for name in ("row", "score", "col")
        )
        rank = _merge_ranks(
            *sort_columns, np.append(np.full(len(local), -1), source), request.k
        )
        cells["place"] = np.zeros(len(block_slice.row_no), np.int64)
        cells["place"][local], remote["place"] = np.split(rank, [len(local)])
        in_top_k = cells["place"] > 0
        local_results = (
            block_slice.answer_probes(cells, in_top_k, request)
            if request.probing
            else select_cells(cells, in_top_k, request.columns)
        )
        remote_results = select_cells(
            remote, (remote["place"] > 0) & (remote["is_answer"] > 0), request.columns
        )
        yield from apply_row_reducer(
            pa.concat_batches([local_results, remote_results]), request
        )


def _merge_ranks(
    row: np.ndarray, score: np.ndarray, col: np.ndarray, source: np.ndarray, k: int
) -> np.ndarray:
    """Return the rank of each record's cell, or 0 beyond ``k``. Duplicate cells are ranked for the first source only."""
    order = np.lexsort((col, -score, row))
    row = row[order]
    col = col[order]
    source = source[order]
    is_row_start, is_cell_start = np.ones((2, len(order)), bool)
    is_row_start[1:] = row[1:] != row[:-1]
    is_cell_start[1:] = is_row_start[1:] | (col[1:] != col[:-1])
    cell_no = is_cell_start.cumsum() - 1
    rank = cell_no - cell_no[is_row_start][is_row_start.cumsum() - 1] + 1
    result = np.empty_like(rank)
    result[order] = np.where(
        (rank <= k) & (source == source[is_cell_start][cell_no]), rank, 0
    )
    return result


def all_votes(
    visitors: BlockVectors, request: ProductRequest, left_columns: Sequence[str]
) -> Batches:
    """Yield the results of the probes on this block's keys, using every user who has those keys."""
    for block_slice, cells in visitors.scored(request, left_columns):
        yield block_slice.answer_probes(cells, ~np.isnan(cells["score"]), request)


def partner_scores(visitors: BlockVectors, measure: Score) -> Batches:
    """Yield ``row, col, score`` for each vector and each of its ``partners`` present in this block."""
    (col_no, cols), n_keys = pd.factorize(visitors.right["col"]), visitors.n_keys
    codes, order = stable_sort_with_indices(col_no * n_keys + visitors.right["key_no"])
    entries = {
        name: values[order]
        for name, values in visitors.right.items()
        if name.startswith("right_")
    }
    starts = codes.searchsorted(np.arange(len(cols) + 1) * n_keys)
    partners = visitors.records["partners"]
    pair_ids = (
        visitors.ids.repeat(partners.value_lengths().to_numpy()),
        partners.flatten().to_numpy(),
    )
    pairs = np.stack([pd.Index(cols).get_indexer(ids) for ids in pair_ids])
    pairs = pairs[:, pairs[1] >= 0]
    sizes = np.diff(starts)
    for left, right in np.array_split(
        pairs, 1 + sizes[pairs[0]].sum() // SLICE_PRODUCTS, axis=1
    ):
        pair_no = np.arange(len(left)).repeat(sizes[left])
        left_pos = (
            np.arange(len(pair_no)) + (starts[left + 1] - sizes[left].cumsum())[pair_no]
        )
        lookup_codes = codes[left_pos] + ((right - left) * n_keys)[pair_no]
        right_pos = np.minimum(codes.searchsorted(lookup_codes), len(codes) - 1)
        terms = np.where(
            codes[right_pos] == lookup_codes,
            entries["right_value"][left_pos] * entries["right_value"][right_pos],
            0.0,
        )
        totals = {
            name.replace("right_", "left_"): values[starts[left]]
            for name, values in entries.items()
        }
        totals |= {name: values[starts[right]] for name, values in entries.items()}
        totals["dot"] = np.bincount(pair_no, terms, len(left)).astype(float)
        yield pa.record_batch(
            {"row": cols[left], "col": cols[right], "score": measure(totals)}
        )
