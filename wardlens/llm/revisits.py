"""Resolve a web archive's "not modified" revisit records to their original responses.

When a server answers a recrawl with 304, the archive (WARC, ISO 28500) stores a revisit record with
a few headers and no payload. The payload is restored from the latest earlier full response for the same
URL, provided the cache validators match. Headers are updated as in an HTTP cache (RFC 9111).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    concat,
    exists,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

from wardlens.llm.frames import (
    INPUT_STRUCT_COL,
    pack_input_columns,
    unpack_input_columns,
)
from wardlens.operators.ordered import OrderedGroups, before
from wardlens.operators.skew import salted_join
from wardlens.sources.workspace import materialize_table

# Headers that a 304 response may update. All others describe the stored payload or the original connection.
UPDATABLE_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
_DEFAULT_PORTS = {"http": 80, "https": 443}
_HOST_PATTERN = r"(?i)://(?:[^/?@]*@)?(?:www\.)?([^/?]*)"
_PATH_PATTERN = r"://[^/?]*([^?]*)"
# Matches all query parameters except tracking parameters.
_QUERY_PARAM_PATTERN = r"(?i)(?:^\?|&)(?!(?:utm_[a-z]+|fbclid|gclid)(?:[=&]|$))([^&]+)"
_BLANK_LINE = "\r\n\r\n"


def _parse_headers(header_block: Column) -> Column:
    """Parse headers into ``name``/``value`` structs, skipping the status line and unfolding continuation lines."""

    def parse_line(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        return struct(
            name.alias("name"),
            btrim(substr(line, F.length(name) + 2), lit(" \t")).alias("value"),
        )

    lines = split(regexp_replace(header_block, r"\r\n[ \t]+", " "), "\r\n")
    return transform(
        F.filter(lines, lambda line, index: (index > 0) & line.contains(":")),
        parse_line,
    )


def get_header(headers: Column | str, name: str) -> Column:
    """Return the value of the first header whose lowercased name equals ``name``, or null if there is none."""
    return get(F.filter(headers, lambda header: lower(header["name"]) == name), 0)[
        "value"
    ]


def parse_records(records: DataFrame, column: str = "record") -> DataFrame:
    """Parse binary WARC records, one per row, into the columns expected by ``resolve_revisits``.

    A record is ``truncated`` if it has a WARC-Truncated header or is shorter than its Content-Length.
    Missing or malformed fields are null.
    """

    def extract_header_block(col_name: str) -> Column:
        return substring_index(col(col_name).cast("string"), _BLANK_LINE, 1)

    def extract_body(col_name: str, length: Column | None = None) -> Column:
        return substr(
            col(col_name),
            octet_length(f"{col_name}_head") + len(_BLANK_LINE) + 1,
            length,
        )

    def get_warc_field(name: str) -> Column:
        return get(
            regexp_extract_all(
                "record_head", lit(rf"\n(?i){name}:[ \t]*([^\r]*[^\r \t])"), 1
            ),
            0,
        )

    return (
        records.select(col(column).cast("binary").alias("record"))
        .withColumn("record_head", extract_header_block("record"))
        .withColumn("declared", get_warc_field("Content-Length").try_cast("int"))
        .withColumn("block", extract_body("record", col("declared")))
        .withColumn("block_head", extract_header_block("block"))
        .select(
            get_warc_field("WARC-Record-ID").alias("record_id"),
            get_warc_field("WARC-Type").alias("warc_type"),
            get_warc_field("WARC-Profile").alias("profile"),
            get_warc_field("WARC-Target-URI").alias("url"),
            get_warc_field("WARC-Date").try_cast("timestamp").alias("date"),
            (
                get_warc_field("WARC-Truncated").isNotNull()
                | (F.length("block") < col("declared"))
            ).alias("truncated"),
            regexp_extract("block_head", r"^HTTP/[0-9.]+ ([0-9]{3})", 1)
            .try_cast("int")
            .alias("status"),
            _parse_headers(make_valid_utf8("block_head")).alias("headers"),
            extract_body("block").alias("payload"),
        )
    )


def canonicalize_url(url: Column | str) -> Column:
    """Return the canonical form of an HTTP(S) URL, or null for any other input.

    Strips the scheme, user info, leading ``www.``, default port, fragment and tracking parameters.
    Lowercases the host, replaces an empty path with ``/``, and sorts the query parameters.
    """
    clean_url = substring_index(btrim(url, lit(" <>")), "#", 1)
    scheme = lower(substring_index(clean_url, "://", 1))
    host = regexp_extract(clean_url, _HOST_PATTERN, 1)
    path = regexp_extract(clean_url, _PATH_PATTERN, 1)
    hosts = [
        when(scheme == name, regexp_replace(host, rf"\.?(:{port}|:)?$", ""))
        for name, port in _DEFAULT_PORTS.items()
    ]
    query_params = regexp_extract_all(
        regexp_extract(clean_url, r"(?s)\?.*", 0), lit(_QUERY_PARAM_PATTERN), 1
    )
    query = array_join(array_prepend(sort_array(query_params), ""), "&")
    return concat(
        lower(coalesce(*hosts)),
        regexp_replace(path, "^$", "/"),
        regexp_replace(query, "^&", "?"),
    )


def _cache_validators_match(new_headers: Column, stored_headers: Column) -> Column:
    """Compare by ETag (weak comparison) if the revisit has one, else by Last-Modified. True if it has neither."""
    etag, stored_etag = (
        regexp_replace(get_header(headers, "etag"), "^W/", "")
        for headers in (new_headers, stored_headers)
    )
    mtime, stored_mtime = (
        get_header(headers, "last-modified")
        for headers in (new_headers, stored_headers)
    )
    return when(etag.isNotNull(), etag.eqNullSafe(stored_etag)).otherwise(
        mtime.isNull() | mtime.eqNullSafe(stored_mtime)
    )


def _merge_headers(
    new_headers: Column, stored_headers: Column, updatable_headers: Sequence[str]
) -> Column:
    allowed_names = [name.lower() for name in updatable_headers]
    new_headers, stored_headers = coalesce(new_headers, array()), coalesce(
        stored_headers, array()
    )

    def is_updated(header: Column) -> Column:
        name = lower(header["name"])
        return (
            name.isin(allowed_names)
            & exists(new_headers, lambda new: lower(new["name"]) == name)
        ).eqNullSafe(True)

    return concat(
        F.filter(stored_headers, lambda header: ~is_updated(header)),
        F.filter(new_headers, is_updated),
    )


def _build_captures(records: DataFrame) -> DataFrame:
    """Assign each record a unique ``capture`` key, packing full responses and revisits into struct columns.

    Materialized because parsing is expensive. The file name and row index keep keys unique for duplicate records.
    """
    warc_type = lower("warc_type")
    status = col("status")
    is_revisit = (warc_type == "revisit") & coalesce(
        col("profile").endswith("/server-not-modified"), status == 304
    )
    is_full = (
        (warc_type == "response")
        & (status == 200)
        & ~col("truncated").eqNullSafe(True)
        & isnotnull("date")
    )
    captures = records.select(
        canonicalize_url("url").alias("canonical_url"),
        "date",
        "record_id",
        xxhash64("headers", "payload").alias("content"),
        is_full.alias("is_full"),
        when(is_full, struct("status", "headers", "payload")).alias("response"),
        when(is_revisit, pack_input_columns()).alias(INPUT_STRUCT_COL),
    )
    capture_key = struct(
        "date",
        "record_id",
        "content",
        xxhash64("_metadata.file_name", "_metadata.row_index"),
    )
    return (
        materialize_table(captures, "captures")
        .withColumn("capture", capture_key)
        .drop("record_id", "content")
    )


def _with_latest_response(captures: DataFrame) -> DataFrame:
    """As-of join each revisit to the ``latest`` earlier full capture of the same URL."""
    # Revisits sort first on equal dates, so they only match strictly earlier responses.
    timeline = captures.filter(col("is_full") | isnotnull(INPUT_STRUCT_COL))
    by_url = OrderedGroups.of(
        timeline, ["canonical_url"], ["date", "is_full", "capture"]
    )
    with_latest = by_url.scan(
        latest=before(
            F.max, expr("if(is_full AND canonical_url IS NOT NULL, capture, NULL)")
        )
    )
    # To avoid skew on a null join key, unmatched revisits use their own capture key, which matches no response.
    return with_latest.filter(isnotnull(INPUT_STRUCT_COL)).withColumn(
        "wanted", coalesce("latest", "capture")
    )


def resolve_revisits(
    records: DataFrame, updatable_headers: Sequence[str] = UPDATABLE_HEADERS
) -> DataFrame:
    """Return each not-modified revisit in the parsed records, resolved to its original response.

    Adds ``canonical_url``, the ``response_id`` and ``response_date`` of the latest earlier
    non-truncated response with status 200, and an ``outcome``:

    * ``resolved``: ``status``, ``payload`` and ``headers`` are copied from the response, with the
      revisit's ``updatable_headers`` overriding the stored values.
    * ``validator_mismatch``: the page changed between captures, so the revisit is left unchanged.
    * ``no_earlier_response``: also covers a null or malformed URL or date, and equal dates.

    Ties on response date are broken by the highest record id. Duplicate responses count once, and
    duplicate revisits are preserved. Null headers are treated as empty, and payloads of any size, including
    empty or null, are copied unchanged. Other columns pass through unless they collide with an output column, and
    empty input produces empty output. Hot URLs are spread across tasks, and payloads bypass the as-of join.
    """
    captures = _build_captures(records)
    revisits = _with_latest_response(captures.drop("response"))
    responses = captures.filter("is_full").selectExpr("capture AS wanted", "response")

    new_headers = col(INPUT_STRUCT_COL)["headers"]
    stored_headers = col("response.headers")
    outcome = (
        when(isnull("latest"), "no_earlier_response")
        .when(_cache_validators_match(new_headers, stored_headers), "resolved")
        .otherwise("validator_mismatch")
    )

    def replace_if_resolved(col_name: str, value: Column) -> Column:
        return when(col("outcome") == "resolved", value).otherwise(
            col(INPUT_STRUCT_COL)[col_name]
        )

    return unpack_input_columns(
        salted_join(
            revisits, responses, ["wanted"], "left", row_id="capture"
        ).withColumn("outcome", outcome),
        status=replace_if_resolved("status", col("response.status")),
        headers=replace_if_resolved(
            "headers", _merge_headers(new_headers, stored_headers, updatable_headers)
        ),
        payload=replace_if_resolved("payload", col("response.payload")),
        canonical_url=col("canonical_url"),
        response_id=col("latest.record_id"),
        response_date=col("latest.date"),
        outcome=col("outcome"),
    )
