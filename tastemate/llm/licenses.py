"""Scan documents for licence notices and SPDX identifier tags.

One Aho-Corasick automaton matches both in a single pass, without a shuffle. The expression after a tag is extracted
from the original text and evaluated by :mod:`tastemate.llm.license_terms`.
"""

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from tastemate.llm.arrays import texts_to_bytes
from tastemate.llm.documents import (
    cache_per_worker,
    make_text_udf,
    text_or_empty,
    with_struct_fields,
)
from tastemate.llm.license_terms import FAMILY_TERMS, TERMS, parse_expression
from tastemate.llm.phrases import PhraseFinder, TokenizedText

# The names of the four most common licence families.
LICENSE_NAME_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Names of other licence families, and phrases from standard notices.
NOTICE_PHRASES = {
    "gnu affero general public license": "agpl",
    "all rights reserved": "all-rights-reserved",
    "apache org licenses": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "boost software license": "bsl",
    "creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc0 1 0": "cc0",
    "eclipse public license": "epl",
    "gnu free documentation license": "gfdl",
    "gnu gpl": "gpl",
    "isc license": "isc",
    "gnu lesser general public license": "lgpl",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "mozilla public license": "mpl",
    "free and unencumbered software released into the public domain": "unlicense",
}

SPDX_TAG = "spdx license identifier"

# Probability that a single finding of each kind states the document's actual licence.
CONFIDENCE = {"tag": 0.95, "name": 0.7, "notice": 0.7, "malformed_tag": 0.3}

_TAG_SEPARATOR_PATTERN = re.compile(r"[ \t:=\"']*")
_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "labels": pa.list_(pa.string()),
        "expression": pa.string(),
        "terms": pa.string(),
    }
)
_REPORT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "findings": pa.list_(_FINDING_TYPE),
        "labels": pa.list_(pa.string()),
        "terms": pa.string(),
        "score": pa.float64(),
    }
)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Detect licences in ``text`` and add ``n_words``, ``findings``, ``labels``, ``terms`` and ``score`` columns.

    ``findings`` lists every phrase or tag match in text order, including overlapping matches. Each has a ``kind``,
    the zero-based index of its first ``word``, character offsets, ``labels`` and ``terms``. A tag also has its
    ``expression``; a malformed tag has no labels and unknown terms. At the document level, ``labels`` are the sorted
    distinct families, ``terms`` are the most restrictive ones found, and ``score`` is the probability that at least
    one finding is a true positive. With no findings, as for a null text, ``terms`` is null and ``score`` is 0. A named
    licence takes precedence over the phrase "all rights reserved".

    Texts are never truncated, duplicate rows are preserved, and empty input gives empty output. Other columns pass
    through unchanged, including nulls, unless an output column of the same name overwrites them.
    """
    get_finder = cache_per_worker(docs.sparkSession, _build_phrase_finder)

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _build_license_report(get_finder(), TokenizedText(text))
                for text in texts_to_bytes(texts)
            ],
            _REPORT_TYPE,
        )

    return with_struct_fields(
        docs, make_text_udf(scan, from_arrow_type(_REPORT_TYPE))(text_or_empty())
    )


def _build_phrase_finder() -> PhraseFinder:
    phrases_by_kind = {
        "name": LICENSE_NAME_PHRASES,
        "notice": NOTICE_PHRASES,
        "tag": {SPDX_TAG: None},
    }
    entries = (
        (phrase, kind, label)
        for kind, phrases in phrases_by_kind.items()
        for phrase, label in phrases.items()
    )
    return PhraseFinder(
        {
            tuple(phrase.encode().split()): (kind, label)
            for phrase, kind, label in entries
        }
    )


def _build_license_report(finder: PhraseFinder, text: TokenizedText) -> dict:
    matches = sorted(finder.find(text))
    original_text = text.raw.decode(errors="replace") if matches else ""
    findings = []
    for start_word, stop_word, (kind, label) in matches:
        start, end = text.original_span(start_word, stop_word)
        finding = {"kind": kind, "word": start_word, "start": start, "end": end}
        if kind != "tag":
            finding |= {"labels": [label], "terms": FAMILY_TERMS[label]}
        elif parsed := parse_expression(
            original_text, _TAG_SEPARATOR_PATTERN.match(original_text, end).end()
        ):
            finding |= {
                "labels": sorted(parsed.families),
                "terms": parsed.terms,
                "expression": parsed.text,
            }
        else:
            finding |= {"kind": "malformed_tag", "labels": [], "terms": "unknown"}
        findings.append(finding)
    # Many ordinary licence headers start with "All rights reserved", so it sets the terms only if no licence is named.
    non_proprietary = [
        finding for finding in findings if finding["terms"] != "proprietary"
    ]
    effective_findings = (
        non_proprietary
        if any(finding["labels"] for finding in non_proprietary)
        else findings
    )
    return {
        "n_words": len(text),
        "findings": findings,
        "labels": sorted(
            {label for finding in findings for label in finding["labels"]}
        ),
        "terms": max(
            (finding["terms"] for finding in effective_findings),
            key=TERMS.index,
            default=None,
        ),
        "score": 1.0
        - math.prod(1 - CONFIDENCE[finding["kind"]] for finding in findings),
    }
