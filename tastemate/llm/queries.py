"""Predefined corpus queries over a directory containing the Parquet tables ``documents`` and ``benchmark``."""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    col,
    crc32,
    expr,
    flatten,
    lit,
    sha2,
    size,
    sort_array,
)

from tastemate.llm import bpe
from tastemate.llm.collocations import top_collocations
from tastemate.llm.decontamination import find_contamination
from tastemate.llm.documents import text_or_empty
from tastemate.llm.language_id import identify_languages, train_language_model
from tastemate.llm.licenses import scan_licenses
from tastemate.llm.line_dedup import dedup_lines
from tastemate.llm.minhash import MinHashConfig, near_duplicate_groups
from tastemate.llm.packing import assign_sequences, chunk_documents
from tastemate.llm.pseudonyms import pseudonymize
from tastemate.llm.quality import apply_quality_rules
from tastemate.llm.sharding import assign_shards, measure_documents
from tastemate.llm.tokens import read_tokenizer, tokenize_texts
from tastemate.operators.frames import alias_columns
from tastemate.session import SETTING_PREFIX

logger = logging.getLogger(__name__)

RANK_FILE = "byte_bpe_50k.tiktoken"

# The tokenizer for sequence packing, which drops whitespace, and its end-of-document token ID.
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

# Spark redacts settings with "secret" in their name from its logs. The default key is for demos only.
KEY_SETTING = SETTING_PREFIX + "pseudonym_secret"
TRIAL_KEY = "trial key, known to everyone"


def read_corpus_table(
    spark: SparkSession, sf_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table_name}.parquet")


def load_default_ranks(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> dict[bytes, int]:
    """Load the 50k BPE vocabulary from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.read_ranks(
        spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{RANK_FILE}"
    )


def _read_documents(spark: SparkSession, sf_dir: str, *extra_cols: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir).select("doc_id", "text", *extra_cols)


def fuzzy_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of an earlier line in the corpus."""
    deduped_df = dedup_lines(_read_documents(spark, sf_dir))
    return deduped_df.select(
        "doc_id",
        "n_lines",
        size("removed_lines").alias("n_removed"),
        "removed_lines",
        "text",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and summarize the matching items."""
    matches_df = find_contamination(
        _read_documents(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    )
    item_cols = alias_columns(
        n_items=size("item_ids").cast("bigint"),
        items_sha256=sha2(array_join("item_ids", ","), 256),
    )
    return matches_df.select(
        "doc_id", "n_words", "n_hit", *item_cols, "contaminated", "spans"
    )


def pseudonymized_documents(
    spark: SparkSession, sf_dir: str, key: str | None = None
) -> DataFrame:
    """Pseudonymize the personal identifiers, dates and email local parts in each document."""
    key = key or spark.conf.get(KEY_SETTING, TRIAL_KEY)
    if key == TRIAL_KEY:
        logger.warning(
            "Anyone can reverse pseudonyms made with the trial key. Set %s to your own.",
            KEY_SETTING,
        )
    result_df = pseudonymize(_read_documents(spark, sf_dir), key)
    return result_df.select(
        "doc_id",
        size("pseudonyms").cast("bigint").alias("n_replaced"),
        "pseudonyms",
        "text",
    )


def balanced_shards(spark: SparkSession, sf_dir: str, n_shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts and balancing bytes, tokens and rows.

    ``law`` names the primary balancing metric. ``grown_shard`` is null because adding a shard requires a full repack.
    """
    metrics_df = (
        measure_documents(_read_documents(spark, sf_dir))
        .withColumn("text_crc32", crc32(text_or_empty()))
        .drop("text")
    )
    sharded_df = assign_shards(metrics_df, n_shards).withColumns(
        {"law": lit("bytes"), "grown_shard": expr("int(null)")}
    )
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
        "n_tokens",
    )


def language_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language and spans, excluding the 25% ``held_out`` split from model training."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs_df = _read_documents(spark, sf_dir, "lang").withColumn("held_out", is_held_out)
    model = train_language_model(docs_df.filter("NOT held_out"))
    return identify_languages(docs_df.drop("lang"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "spans"
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and checksums of the token IDs and decoded text."""
    round_trip_df = bpe.encode_and_decode(
        _read_documents(spark, sf_dir), load_default_ranks(spark, tokenizer_dir)
    )
    checksums = alias_columns(
        ids_sha256=sha2("packed_ids", 256), decoded_sha256=sha2("decoded", 256)
    )
    return round_trip_df.select(
        "doc_id", size("token_ids").cast("bigint").alias("n_tokens"), *checksums
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents with a word-bigram Jaccard similarity of at least 80%, and flag the first in each group."""
    return near_duplicate_groups(
        _read_documents(spark, sf_dir), MinHashConfig(shingle_words=2)
    ).drop("text")


def host_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the document and host quality rules. ``base_failed`` flags short or repetitive documents."""
    quality_df = apply_quality_rules(_read_documents(spark, sf_dir, "source"))
    quality_df = quality_df.withColumn(
        "base_failed", arrays_overlap("failed_rules", lit(["short", "repetitive"]))
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    host_cols = [
        "domain",
        col("host_rates.any").alias("host_failure_rate"),
        "host_rejected",
    ]
    return quality_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_rules", *host_cols
    )


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the licenses mentioned in each document. The base columns cover the names of the four common families."""
    name_findings = F.filter("findings", lambda finding: finding["kind"] == "name")
    scanned_df = scan_licenses(_read_documents(spark, sf_dir)).withColumn(
        "names", name_findings
    )
    summary_cols = alias_columns(
        n_base=size("names").cast("bigint"),
        first_word=array_min("names.word"),
        last_word=array_max("names.word"),
        base_labels=array_join(
            sort_array(array_distinct(flatten("names.labels"))), ","
        ),
        labels=array_join("labels", ","),
    )
    return scanned_df.select("doc_id", "n_words", *summary_cols, "score", "terms")


def packed_sequences(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token sequences, returning each chunk's position and token ID checksum."""
    tokenizer_spec = read_tokenizer(
        spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{WORD_TOKENIZER_FILE}"
    )
    chunks_df = chunk_documents(
        tokenize_texts(
            _read_documents(spark, sf_dir), tokenizer_spec, END_ID, by_words=True
        )
    )
    packed_df = assign_sequences(
        chunks_df.withColumn("ids_crc32", crc32("packed_ids")).drop("packed_ids")
    )
    return packed_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def phrase_collocations(
    spark: SparkSession, sf_dir: str, per_language: int = 2000
) -> DataFrame:
    """Return the top-scoring collocations of two to four words for each language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts at its lowest-scoring split,
    and ``n`` is the total word count for the language.
    """
    collocations_df = top_collocations(
        _read_documents(spark, sf_dir, "lang"), per_language
    )
    count_exprs = (
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "n_lang_words AS n",
    )
    return collocations_df.selectExpr("lang", "rank", "phrase", *count_exprs, "score")
