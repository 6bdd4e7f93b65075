"""Validation and minimum-cost structural repair of chat conversations.

Turns are ordered, and each is encoded as two characters: its role's initial and a fault code. Spark splits every
conversation into short spans, which :mod:`tastemate.llm.repair_grammar` parses in full, and then merges the chart cells
of adjacent spans level by level. The work is therefore linear, and a conversation of any length is distributed across
the cluster: only its codes are ever collected in one task, never its texts.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    right,
    rtrim,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from tastemate.llm import arrays
from tastemate.llm import repair_grammar as grammar
from tastemate.llm.documents import (
    digest,
    packed,
    make_text_udf,
    unpack_columns,
    text_or_empty,
)
from tastemate.operators.frames import alias_columns, union_frames
from tastemate.operators.ranking import rank_per_group
from tastemate.operators.skew import find_hot_keys
from tastemate.sources.scratch import materialize, materialize_with_metrics, staged_work

# Turns per leaf span, which is parsed over all split points, and spans merged into one row at each following level.
SPAN_TURNS, JOINED_SPANS = 8, 256

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = [".", "!", "?"]

_CELL = pa.list_(
    pa.struct({"cost": pa.int64(), "audit": pa.string(), "symbol": pa.string()})
)
_ROWS_AT_ONCE = 10_000


class RepairResult(NamedTuple):
    """The result of :func:`repair_conversations`.

    Attributes:
        report: One row per ``conv_id``, with ``gaps`` (turn numbers missing between its lowest and highest), counts of
            ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal`` (the number of invalid role transitions),
            and the ``cost`` and ``audit`` (edit script) of the repair.
        turns: The repaired conversations, with each turn's contiguous 0-based ``position`` and its ``edit`` code.
    """

    report: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> RepairResult:
    """Repair each conversation in ``conv_id, turn, role, text`` to an optional system turn plus complete exchanges.

    Turns are ordered by number, nulls first, and then by role and text. Roles are identified by their first character.
    A turn is assigned the first fault that applies: *blank* if it is all whitespace, *duplicate* if the same role and
    text occurred earlier, as in a duplicate row, and *truncated* if it does not end in ``. ! ?``. Blank and duplicate
    turns are always deleted. Other turns are kept, deleted or relabeled as user or assistant, and empty turns may be
    inserted, with costs from :data:`tastemate.llm.repair_grammar.EDIT_COSTS`. Ties between minimum-cost repairs go to
    the one whose audit string sorts first.

    A null role or text is treated as empty, and rows with a null id form one conversation. Texts are never truncated,
    and empty input returns no rows. Other columns pass through and are null in inserted turns, unless an output column
    of the same name overwrites them.
    """
    role = coalesce(col("role").cast("string"), lit(""))
    key = coalesce(concat(lit("="), col("conv_id").cast("string")), lit("")).cast(
        "binary"
    )
    rows = packed(turns.withColumns({"role": role, "text": text_or_empty()}), key=key)
    with staged_work(turns.sparkSession) as keep:
        # Break ties by input position so that even a large run of duplicate rows can be split across partitions.
        order_by = ["doc.turn", "doc.role", "doc.text", "row_no"]
        numbered = rows.withColumn("row_no", monotonically_increasing_id())
        ranked = rank_per_group(numbered, ["key"], order_by, find_hot_keys(rows, "key"))
        ranked = keep(
            materialize(
                ranked.select(
                    "key", "doc", expr("bigint(place) - 1 AS place"), *_turn_features()
                )
            )
        )
        report = keep(
            materialize(
                _build_repair_report(
                    ranked, _parse_conversations(_build_leaf_spans(ranked))
                )
            )
        )
    return RepairResult(report.drop("key"), _apply_edits(ranked, report))


def hash_transcripts(turns: DataFrame) -> DataFrame:
    """Return ``conv_id, sha256``, hashing each repaired conversation as newline-separated ``role:text`` lines.

    Hashing is sequential, so each conversation is streamed through a single task, one batch at a time.
    """
    line = concat(
        when(col("position") > 0, "\n").otherwise(""), "role", lit(":"), "text"
    ).cast("binary")
    lines = turns.select("conv_id", "position", line.alias("line"))
    schema = lines.select("conv_id", lit("").alias("sha256")).schema
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist())
        )
        for conv_id, conv_rows in groupby(rows, lambda row: row[0]):
            hasher = hashlib.sha256()
            for _, line_bytes in conv_rows:
                hasher.update(line_bytes)
            yield {"conv_id": conv_id, "sha256": hasher.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while chunk := list(islice(digests, _ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return (
        lines.repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .mapInArrow(hash_partition, schema)
    )


def _turn_features() -> list[Column]:
    """Return the per-turn feature columns for the grammar. Roles without a grammar rule map to the initial ``x``."""
    role, text = col("doc.role"), col("doc.text")
    initial = left(role, lit(1))
    last_char = right(rtrim(text, lit(_WHITE_SPACE)), lit(1))
    fault = when(last_char == "", grammar.BLANK).when(
        last_char.isin(_SENTENCE_ENDS), grammar.SOUND
    )
    return alias_columns(
        initial=when(
            initial.isin(sorted(set("".join(grammar.VALID_TRANSITIONS)))), initial
        ).otherwise("x"),
        fault=fault.otherwise(grammar.TRUNCATED),
        content=digest(concat_ws(":", length(role), role, text)),
    )


def _build_leaf_spans(ranked: DataFrame) -> DataFrame:
    """Return one parsed ``key, span, initials, faults, cell`` row for every ``SPAN_TURNS`` turns."""

    def parse_spans(spans: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        chart = grammar.ParseChart()
        for initials, faults in spans:
            yield _cells_to_array(
                map(chart.parse, initials.to_pylist(), faults.to_pylist())
            )

    first_occurrences = ranked.groupBy("key", "content").agg(
        F.min("place").alias("place")
    )
    fault = when(
        isnull("content") & (col("fault") != grammar.BLANK), grammar.DUPLICATE
    ).otherwise(col("fault"))
    turn_codes = ranked.select("key", "place", "initial", "fault").join(
        first_occurrences, ["key", "place"], "left"
    )
    spans = turn_codes.select(
        "key", *alias_columns(span=col("place"), initials=col("initial"), faults=fault)
    )
    spans = _group_spans(spans, SPAN_TURNS).drop("parts")
    return spans.withColumn(
        "cell", arrow_udf(parse_spans, from_arrow_type(_CELL))("initials", "faults")
    )


def _group_spans(spans: DataFrame, n_parts: int) -> DataFrame:
    """Group every ``n_parts`` consecutive spans into one parent span that lists them, in order, in ``parts``."""
    parts = sort_array(collect_list(struct(*spans.drop("key").columns))).alias("parts")
    grouped = spans.groupBy("key", expr(f"span div {n_parts}").alias("longer")).agg(
        parts
    )
    code_cols = (
        array_join(f"parts.{name}", "").alias(name) for name in ("initials", "faults")
    )
    return grouped.select("key", col("longer").alias("span"), *code_cols, "parts")


def _parse_conversations(spans: DataFrame) -> DataFrame:
    """Merge spans level by level into one root span per conversation. Completed conversations skip later levels."""

    def merge_cells(parts: pa.Array) -> pa.Array:
        def to_cell(entries: list[dict]) -> grammar.Cell:
            return {
                entry["symbol"]: (entry["cost"], entry["audit"]) for entry in entries
            }

        return _cells_to_array(
            grammar.concat_cells(list(map(to_cell, children)))
            for children in parts.to_pylist()
        )

    completed = []
    is_complete = expr("span = 0 AND size(parts) = 1")
    while True:
        level, metrics = materialize_with_metrics(
            _group_spans(spans, JOINED_SPANS), highest=F.max("span")
        )
        completed.append(
            level.where(is_complete)
            .withColumn("cell", expr("parts[0].cell"))
            .drop("parts")
        )
        merged_cell = arrow_udf(merge_cells, from_arrow_type(_CELL))("parts.cell")
        spans = level.where(~is_complete).withColumn("cell", merged_cell).drop("parts")
        if not metrics["highest"]:
            return union_frames([*completed, spans])


def _cells_to_array(cells: Iterator[grammar.Cell]) -> pa.Array:
    return pa.array(
        [[(*entry, symbol) for symbol, entry in cell.items()] for cell in cells], _CELL
    )


def _build_repair_report(ranked: DataFrame, parsed: DataFrame) -> DataFrame:
    turn_numbers = ranked.select(
        "key", "doc.conv_id", col("doc.turn").cast("decimal(20, 0)").alias("turn")
    )
    gaps = expr(
        "try_cast(zeroifnull(max(turn) - min(turn) + 1 - count(DISTINCT turn)) AS bigint) AS gaps"
    )

    def count_matches(col_name: str, pattern: str) -> Column:
        return regexp_count(col_name, lit(pattern)).cast("bigint")

    best_repair = array_min(
        F.filter("cell", lambda entry: entry["symbol"].isin(*grammar.ACCEPTING_SYMBOLS))
    )
    metric_cols = alias_columns(
        blank=count_matches("faults", grammar.BLANK),
        duplicate=count_matches("faults", grammar.DUPLICATE),
        truncated=count_matches("faults", grammar.TRUNCATED),
        illegal=count_matches(
            "initials", f"(?!{'|'.join(grammar.VALID_TRANSITIONS)}).(?=.)"
        ),
        cost=best_repair["cost"],
        audit=best_repair["audit"],
    )
    return (
        turn_numbers.groupBy("key", "conv_id")
        .agg(gaps)
        .join(parsed.select("key", *metric_cols), "key")
    )


def _expand_edit_steps(audits: pa.Array) -> pa.Array:
    """Expand each audit into its output turns: the ``edit`` code and the original ``place``, negative if inserted."""
    audits = arrays.texts_to_bytes(audits)
    edit_codes = np.frombuffer(b"".join(audits), "S1")
    lengths = np.array([len(audit) for audit in audits])
    starts = arrays.counts_to_offsets(lengths)[:-1]
    in_source = edit_codes != b"I"
    in_output = edit_codes != b"D"
    n_source_before = in_source.cumsum() - in_source
    source_positions = np.where(
        in_source,
        n_source_before - np.repeat(n_source_before[starts], lengths),
        ~arrays.concat_ranges(0, lengths),
    )
    steps = arrays.struct_array(
        edit=pa.array(edit_codes[in_output]).cast(pa.string()),
        place=source_positions[in_output],
    )
    return arrays.list_array(np.add.reduceat(in_output, starts, dtype=np.int64), steps)


def _apply_edits(ranked: DataFrame, report: DataFrame) -> DataFrame:
    """Apply the edit scripts. Every conversation ends with the assistant, so position determines an edited role."""
    steps = make_text_udf(
        _expand_edit_steps, "array<struct<edit: string, place: bigint>>"
    )("audit").alias("steps")
    edits = report.select("key", "conv_id", steps).withColumn("n_turns", size("steps"))
    edits = edits.select(
        "key", "conv_id", "n_turns", posexplode("steps").alias("position", "step")
    )
    rows = edits.select("*", "step.*").join(
        ranked.select("key", "place", "doc"), ["key", "place"], "left"
    )
    expected_role = when(
        (col("n_turns") - col("position")) % 2 == 0, grammar.NEW_ROLES["u"]
    )
    return unpack_columns(
        rows,
        conv_id=col("conv_id"),
        role=when(col("edit") == "K", col("doc.role")).otherwise(
            expected_role.otherwise(grammar.NEW_ROLES["a"])
        ),
        text=coalesce("doc.text", lit("")),
        position=col("position").cast("bigint"),
        edit=col("edit"),
    )
