"""Resolve WARC "not modified" revisit records to their original responses.

When a server returns 304, the crawler stores only the new headers. The payload is in the most recent earlier full
response for the same URL. This module finds that response with an as-of join, checks that the cache validators match
(RFC 9111, section 4.3.4), and updates the stored headers with those that a 304 may change (RFC 9110, section 15.4.5).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    get,
    instr,
    least,
    length,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    upper,
    when,
    xxhash64,
)

from tastemate.llm.bloom import build_broadcast_filter
from tastemate.llm.documents import (
    bind,
    digest,
    packed,
    unpack_columns,
    with_struct_fields,
)
from tastemate.operators.frames import alias_columns
from tastemate.operators.skew import find_hot_keys, salted_join
from tastemate.sources.scratch import (
    materialize,
    materialize_with_count,
    setting,
    staged_work,
)

# Headers in a 304 response that override those of the stored response.
UPDATED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

# Query parameters used only for visitor tracking.
TRACKING_PARAMETER = r"(?i)^(utm_\w*|fbclid|gclid)(=|$)"

# Sort order of a URL's records. Revisits sort first on equal timestamps, and ``key`` breaks ties between duplicates.
_TIMELINE_ORDER = ("time", "is_original", "id", "content", "key")

_BLANK_LINE = "\r\n\r\n"
_URL_PATTERN = r"(?s)^<?(?:([A-Za-z][A-Za-z0-9+.-]*)://)?(?:[^/?#@]*@)?([^/?#>]*)([^?#>]*)\??([^#>]*)"


def get_header(headers: Column, name: str) -> Column:
    """Return the first value of a header. ``name`` must be lowercase."""
    return get(F.filter(headers, lambda field: lower(field["name"]) == name), 0)[
        "value"
    ]


def parse_records(raw_records: DataFrame) -> DataFrame:
    """Replace ``record``, the raw bytes of a WARC record, with the columns that :func:`resolve_revisits` expects.

    These are ``record_id``, ``record_type``, ``target_uri``, ``record_date``, ``profile``, ``payload_digest``,
    ``truncated``, ``status``, ``headers`` (ordered HTTP name/value pairs) and ``payload``. Missing or malformed values
    become null. A record shorter than its declared length is flagged as truncated.
    """

    def build_record_struct(warc: Column, http: Column, block: Column) -> Column:
        is_incomplete = length(block) < get_header(
            warc["fields"], "content-length"
        ).try_cast("bigint")
        columns = {
            "record_id": get_header(warc["fields"], "warc-record-id"),
            "record_type": lower(get_header(warc["fields"], "warc-type")),
            "target_uri": get_header(warc["fields"], "warc-target-uri"),
            "record_date": get_header(warc["fields"], "warc-date").try_cast(
                "timestamp"
            ),
            "profile": get_header(warc["fields"], "warc-profile"),
            "payload_digest": get_header(warc["fields"], "warc-payload-digest"),
            "truncated": get_header(warc["fields"], "warc-truncated").isNotNull()
            | coalesce(is_incomplete, lit(False)),
            "status": regexp_extract(
                http["first_line"], r"^HTTP/\S+ +(\d{3})\b", 1
            ).try_cast("int"),
            "headers": http["fields"],
            "payload": substr(block, http["body_start"]),
        }
        return struct(*alias_columns(**columns))

    def parse_record(warc: Column) -> Column:
        content_length = coalesce(
            get_header(warc["fields"], "content-length").try_cast("int"),
            length("record"),
        )
        block = substr("record", warc["body_start"], content_length)
        return bind(
            block,
            lambda block: bind(
                _parse_message_head(block),
                lambda http: build_record_struct(warc, http, block),
            ),
        )

    raw_records = raw_records.withColumn("record", col("record").cast("binary"))
    return with_struct_fields(
        raw_records, bind(_parse_message_head(col("record")), parse_record)
    ).drop("record")


def canonicalize_url(url: Column) -> Column:
    """Canonicalize a URL by lowercasing its scheme and host and sorting its query parameters.

    Strips user info, default ports, tracking parameters and the fragment. Returns null if the scheme or host is missing.
    """
    scheme, host, path, query = (
        regexp_extract(trim(url), _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    origin = regexp_replace(
        lower(concat_ws("://", scheme, host)),
        r"^(http:.*):80$|^(https:.*):443$",
        "$1$2",
    )
    query_params = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER),
    )
    path_and_query = concat_ws(
        "?",
        substr(path, lit(2)),
        nullif(array_join(sort_array(query_params), "&"), lit("")),
    )
    return when((scheme != "") & (host != ""), concat_ws("/", origin, path_and_query))


def resolve_revisits(
    records: DataFrame, updated_headers: Sequence[str] = UPDATED_HEADERS
) -> DataFrame:
    """Return each not-modified revisit with ``canonical_url``, ``outcome``, ``original_id`` and ``original_date``.

    The original is the latest strictly earlier, non-truncated response with status 200, a payload and the same
    canonical URL. Timestamp ties go to the highest ``record_id``. ``outcome`` is one of:

    * ``resolved``: ``status`` and ``payload`` are taken from the original, and ``headers`` are merged.
    * ``validator_mismatch``: the ETags, Last-Modified values or payload digests differ.
    * ``unverified``: one record has a validator, but the other has none to compare it with.
    * ``no_original``: no such response exists, or the revisit has no valid URL or date.

    Unresolved rows keep their own values. Duplicate revisits are preserved, and a content hash breaks ties between
    responses with the same id and timestamp. ``records`` is evaluated once. The as-of join operates on keys only, so a
    URL may have any number of records. Payloads are shuffled once, after a Bloom filter prunes the responses that no
    revisit references.

    Payloads are never truncated, and empty input returns no rows. Other columns pass through unchanged, including
    nulls, unless overwritten by an output column of the same name.
    """
    with staged_work(records.sparkSession) as retain:
        staged_records = retain(_materialize_records(records))
        timeline = staged_records.select(
            digest(col("url")).alias("url"), *_TIMELINE_ORDER
        ).dropna(subset=["url", "time"])
        matches, n_matches = materialize_with_count(_find_latest_originals(timeline))
        bloom_filter = build_broadcast_filter(
            retain(matches).select(xxhash64("original_key")), n_matches
        )

    originals = staged_records.filter("is_original").select(
        col("key").alias("original_key"), "original"
    )
    originals = originals.filter(bloom_filter.may_hold(xxhash64("original_key")))
    revisits = (
        staged_records.filter("NOT is_original")
        .select("key", "url", "doc")
        .join(matches, "key", "left")
    )
    # Avoid null-key skew: unmatched revisits join on their own key, which never matches an original.
    revisits = revisits.withColumn("original_key", coalesce("original_key", "key"))
    hot_keys = find_hot_keys(matches, "original_key")
    # Force a sort-merge join: payloads compress so well that their on-disk size could wrongly trigger a broadcast.
    joined = salted_join(
        revisits, originals.hint("merge"), "original_key", "left", hot_keys, ["key"]
    )

    revisit = col("doc")
    original = col("original")
    restored = {
        "status": original["status"],
        "payload": original["payload"],
        "payload_digest": original["payload_digest"],
    }
    restored["headers"] = _merge_headers(
        original["headers"], revisit["headers"], updated_headers
    )
    is_resolved = col("outcome") == "resolved"
    return unpack_columns(
        joined.withColumn("outcome", _classify_revisit(original, revisit)),
        **{
            name: when(is_resolved, value).otherwise(revisit[name])
            for name, value in restored.items()
        },
        canonical_url=col("url"),
        outcome=col("outcome"),
        original_id=original["record_id"],
        original_date=original["record_date"],
    )


def _parse_message_head(message: Column) -> Column:
    """Parse a header section ending in a blank line into ``first_line``, ``fields`` and a 1-based ``body_start``."""

    def parse_field(line: Column) -> Column:
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t"))
        return struct(
            *alias_columns(name=trim(substring_index(line, ":", 1)), value=value)
        )

    def parse_head(head: Column) -> Column:
        unfolded = regexp_replace(make_valid_utf8(head), r"\r\n[ \t]+", " ")
        fields = transform(
            F.filter(
                split(unfolded, "\r\n"), lambda line, i: (i > 0) & line.contains(":")
            ),
            parse_field,
        )
        body_start = octet_length(head) + len(_BLANK_LINE) + 1
        return struct(
            *alias_columns(
                first_line=substring_index(head, "\r\n", 1),
                fields=fields,
                body_start=body_start,
            )
        )

    return bind(substring_index(message.cast("string"), _BLANK_LINE, 1), parse_head)


def _materialize_records(records: DataFrame) -> DataFrame:
    """Materialize revisits in ``doc`` and candidate originals in ``original``, so reads can prune the other column."""
    record_type = col("record_type")
    is_complete = col("payload").isNotNull() & ~coalesce("truncated", lit(False))
    is_original = (record_type == "response") & (col("status") == 200) & is_complete
    is_revisit = (record_type == "revisit") & (
        col("profile").endswith("/server-not-modified") | (col("status") == 304)
    )
    original = struct(
        "record_id", "record_date", "payload_digest", "status", "headers", "payload"
    )
    rows = packed(
        records.filter(is_original | is_revisit),
        key=monotonically_increasing_id(),
        url=canonicalize_url(col("target_uri")),
        time=col("record_date"),
        id=col("record_id"),
        content=xxhash64(original),
        is_original=record_type == "response",
        original=when(record_type == "response", original),
    )
    with setting(records.sparkSession, "spark.sql.parquet.compression.codec", "zstd"):
        return materialize(
            rows.withColumn("doc", when(~col("is_original"), col("doc")))
        )


def _find_latest_originals(timeline: DataFrame) -> DataFrame:
    """Return ``key, original_key`` for each revisit that has an earlier original.

    The timeline is range-partitioned to spread a hot URL across tasks. Each revisit takes the latest preceding
    original in its own partition, falling back to the latest one carried over from earlier partitions.
    """
    repartitioned = timeline.repartitionByRange("url", *_TIMELINE_ORDER)
    partitions = materialize(repartitioned.withColumn("piece", spark_partition_id()))
    latest_original = F.max(when(col("is_original"), struct(*_TIMELINE_ORDER)))

    carryover_window = (
        Window.partitionBy("url")
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = partitions.groupBy("url", "piece").agg(latest_original.alias("latest"))
    carryover = carryover.select(
        "url", "piece", F.max("latest").over(carryover_window).alias("handed_on")
    ).dropna()

    running_window = (
        Window.partitionBy("url", "piece")
        .orderBy(*_TIMELINE_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    revisits = partitions.withColumn(
        "within", latest_original.over(running_window)
    ).filter("NOT is_original")
    revisits = revisits.join(carryover, ["url", "piece"], "left")
    return revisits.select(
        "key", coalesce("within", "handed_on")["key"].alias("original_key")
    ).dropna()


def _classify_revisit(original: Column, revisit: Column) -> Column:
    """Classify a revisit by ETag if both records have one, else by Last-Modified. Payload digests must not conflict."""
    old_etag, new_etag = (
        get_header(record["headers"], "etag") for record in (original, revisit)
    )
    old_mtime, new_mtime = (
        get_header(record["headers"], "last-modified") for record in (original, revisit)
    )
    # A weak ETag on the revisit matches a strong ETag with the same value on the original, but not vice versa.
    same_version = coalesce(
        (new_etag == old_etag) | (new_etag == concat(lit("W/"), old_etag)),
        new_mtime == old_mtime,
    )
    validators_match = least(
        same_version,
        upper(revisit["payload_digest"]) == upper(original["payload_digest"]),
    )
    has_no_validators = coalesce(
        new_etag, new_mtime, revisit["payload_digest"], old_etag, old_mtime
    ).isNull()
    outcome = when(original.isNull(), "no_original").when(
        validators_match | has_no_validators, "resolved"
    )
    return outcome.when(~validators_match, "validator_mismatch").otherwise("unverified")


def _merge_headers(
    original_headers: Column, revisit_headers: Column, updated_headers: Sequence[str]
) -> Column:
    allowlist = [name.lower() for name in updated_headers]

    def upsert(updates: Column) -> Column:
        def has_no_update(field: Column) -> Column:
            return ~exists(
                updates,
                lambda update: lower(update["name"]).eqNullSafe(lower(field["name"])),
            )

        return concat(
            F.filter(coalesce(original_headers, array()), has_no_update), updates
        )

    return bind(
        F.filter(
            coalesce(revisit_headers, array()),
            lambda field: lower(field["name"]).isin(allowlist),
        ),
        upsert,
    )
