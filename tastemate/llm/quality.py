"""Document-level and host-level quality rules, using only DataFrame functions.

A host whose pages mostly fail the rules is probably spam, so even its passing pages should be dropped. Failure rates
are noisy for hosts with few pages, so each host's rates are shrunk towards the global rates using a beta prior fitted
to the corpus.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from tastemate.llm.documents import (
    WORD_PATTERN,
    bind,
    digest,
    packed,
    unpack_columns,
    text_or_empty,
    with_struct_fields,
)
from tastemate.operators.frames import alias_columns, total
from tastemate.operators.skew import find_hot_keys_from_counts, salted_join
from tastemate.sources.scratch import materialize, staged_work

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Lower and upper bounds on the prior's effective sample size, in documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A document or host fails if it is below a minimum or above a maximum.

    Attributes:
        min_words: Minimum word count (rule ``short``).
        max_repeat_percent: Maximum percentage of words in repeated n-grams (rule ``repetitive``).
        max_symbol_percent: Maximum number of markup symbols per 100 words (rule ``symbols``).
        max_dup_line_percent: Maximum percentage of non-blank lines that duplicate an earlier one (rule ``dup_lines``).
        max_host_rate: Maximum smoothed fraction of a host's documents that fail any rule.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 25
    max_dup_line_percent: int = 50
    max_host_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        return {
            "short": col("n_words") < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * col("n_words"),
            "symbols": 100 * col("n_symbols")
            > self.max_symbol_percent * col("n_words"),
            "dup_lines": 100 * col("n_dup_lines")
            > self.max_dup_line_percent * col("n_lines"),
        }


class BetaPrior(NamedTuple):
    """A beta prior over failure rates, parameterized by its mean and effective sample size in documents."""

    mean: float
    strength: float

    @classmethod
    def fit(
        cls,
        n_hosts: int,
        n_docs: int,
        sum_sq_sizes: float,
        n_failed: int,
        sum_sq_rates: float,
    ) -> "BetaPrior":
        """Fit the prior using the method of moments for hosts of unequal size (Kleinman, 1973).

        ``sum_sq_sizes`` is the sum of ``n ** 2`` and ``sum_sq_rates`` the sum of ``n * rate ** 2`` over all hosts.
        The less their rates vary beyond sampling noise, the stronger the prior.
        """
        mean = n_failed / n_docs if n_docs else 0.0
        if not 0 < mean < 1:
            return cls(mean, _STRONGEST_PRIOR)
        excess_var = (sum_sq_rates - n_docs * mean**2) / (mean * (1 - mean)) - (
            n_hosts - 1
        )
        max_excess = n_docs - sum_sq_sizes / n_docs - (n_hosts - 1)
        strength = (
            max_excess / excess_var - 1
            if min(excess_var, max_excess) > 1e-9 * n_docs
            else _STRONGEST_PRIOR
        )
        return cls(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))

    def shrink(self, n_failed: Column, n_docs: Column) -> Column:
        return (n_failed + self.mean * self.strength) / (n_docs + self.strength)


def extract_domain(url: Column) -> Column:
    """Return the lowercase host of a URL or bare hostname without user info, port or ``www.``, or null if missing."""
    host = regexp_extract(
        lower(trim(url)), r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#]*)", 1
    )
    return nullif(regexp_replace(host, r"^www\.|\.?(:\d*)?$", ""), lit(""))


def compute_text_metrics(docs_df: DataFrame) -> DataFrame:
    """Add the ``METRIC_COLUMNS``, computed per row. All metrics are 0 for null text.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines`` counts non-blank
    lines, and ``n_dup_lines`` those that duplicate an earlier one. ``n_repeat_words`` counts the words covered by
    trigrams that occur more than once, including the first occurrence.
    """
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column, lines: Column) -> Column:
        values = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            size(lines),
            size(lines) - size(array_distinct(lines)),
            when(size(words) > REPEAT_WINDOW, _count_repeated_words(words)).otherwise(
                0
            ),
        )
        return struct(
            *(
                value.cast("bigint").alias(name)
                for name, value in zip(METRIC_COLUMNS, values, strict=True)
            )
        )

    tokenized = struct(
        *alias_columns(
            words=regexp_extract_all(text, lit(WORD_PATTERN), 0), lines=lines
        )
    )
    return with_struct_fields(
        docs_df, bind(tokenized, lambda doc: build_metrics(doc.words, doc.lines))
    )


def evaluate_hosts(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate document metrics into ``domain, n_docs, host_rates, host_rejected``, skipping null domains.

    ``host_rates`` holds the smoothed failure rate for each rule and for ``any`` rule, each with its own prior.
    """
    failures = rules.failures()
    failures["any"] = reduce(or_, failures.values())
    counts = {rule: count_if(condition) for rule, condition in failures.items()}
    hosts_df = materialize(
        metrics_df.dropna(subset="domain")
        .groupBy("domain")
        .agg(*alias_columns(n_docs=count("*"), **counts))
    )

    n_docs = col("n_docs")
    moments = {
        rule: struct(total(rule), total(F.pow(rule, 2) / n_docs)) for rule in failures
    }
    totals = hosts_df.agg(
        *alias_columns(
            sizes=struct(count("*"), total(n_docs), total(F.pow(n_docs, 2))), **moments
        )
    ).first()
    rates = {
        rule: BetaPrior.fit(*totals.sizes, *totals[rule]).shrink(col(rule), n_docs)
        for rule in failures
    }
    result_cols = alias_columns(
        host_rates=struct(*alias_columns(**rates)),
        host_rejected=rates["any"] > rules.max_host_rate,
    )
    return hosts_df.select("domain", "n_docs", *result_cols)


def apply_quality_rules(
    docs_df: DataFrame,
    host_column: str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Replace ``text`` with the ``METRIC_COLUMNS`` and ``domain, failed_rules, host_rates, host_rejected, kept``.

    ``host_column`` holds a URL or hostname. A document is kept if it passes every rule and its host is not rejected.
    Documents without a host have null rates and are evaluated on the document rules alone. Duplicate rows each count
    towards their host, and a rate equal to the threshold passes. Texts are read once and never shuffled; join on
    ``doc_id`` to retrieve the text of kept documents.

    Texts are never truncated, and empty input returns no rows. Other columns pass through unchanged, including nulls,
    unless an output column of the same name overwrites them.
    """
    domain = extract_domain(col(host_column).cast("string"))
    with staged_work(docs_df.sparkSession) as keep:
        metrics_df = keep(
            materialize(
                compute_text_metrics(docs_df.withColumn("domain", domain)).drop("text")
            )
        )
        hosts_df = keep(
            materialize(
                evaluate_hosts(metrics_df, rules).withColumn(
                    "host_key", digest(col("domain"))
                )
            )
        )

    failed_rules = array_compact(
        array(*(when(condition, rule) for rule, condition in rules.failures().items()))
    )
    # Give documents without a host synthetic, non-matching join keys to avoid null-key skew.
    salt = xxhash64("doc_id", *METRIC_COLUMNS)
    join_key = coalesce(digest(col("domain")), unhex(F.hex(salt)))
    df = packed(metrics_df, host_key=join_key, spread=salt, failed=failed_rules)
    df = salted_join(
        df,
        hosts_df,
        "host_key",
        "left",
        find_hot_keys_from_counts(hosts_df, "host_key", "n_docs"),
        salt_by=["spread"],
    )
    is_rejected = coalesce("host_rejected", lit(False))
    result_cols = {
        "host_rejected": is_rejected,
        "kept": (size("failed") == 0) & ~is_rejected,
    }
    return unpack_columns(
        df, failed_rules=col("failed"), host_rates=col("host_rates"), **result_cols
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the distinct word positions covered by repeated n-grams, sorting to make duplicates adjacent."""
    n_ngrams = size(words) - (REPEAT_WINDOW - 1)
    starts = sequence(lit(0), n_ngrams - 1)

    def build_ngram(start: Column) -> Column:
        return struct(
            *alias_columns(
                text=concat_ws(" ", *(words[start + n] for n in range(REPEAT_WINDOW))),
                start=start,
            )
        )

    def count_covered_words(ngrams: Column) -> Column:
        dup_indices = F.filter(
            sequence(lit(1), n_ngrams - 1),
            lambda i: ngrams[i].text == ngrams[i - 1].text,
        )
        offsets = [(lag, n) for lag in (0, 1) for n in range(REPEAT_WINDOW)]
        positions = transform(
            dup_indices,
            lambda i: array(*(ngrams[i - lag].start + n for lag, n in offsets)),
        )
        return size(array_distinct(flatten(positions)))

    return bind(sort_array(transform(starts, build_ngram)), count_covered_words)
