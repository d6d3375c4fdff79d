"""Archive pages as WARC records, deduplicating identical payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    greatest,
    inline,
    least,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    sha1,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

from comeback.llm.frames import join_with_auto_broadcast, sanitize_text
from comeback.llm.warc import CHUNK_BYTES, write_chunks
from comeback.workspace import checkpoint

# WARC 1.1 profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Base32 alphabets used by Spark's `conv` and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def _hex_to_base32(sha1_hex: Column) -> Column:
    hex_groups = (substring(sha1_hex, start, 10) for start in range(1, 40, 10))
    digits = concat(*(lpad(conv(group, 16, 32), 8, "0") for group in hex_groups))
    return translate(digits, _SPARK_DIGITS, _BASE32_DIGITS)


def _record_id(page_id: Column) -> Column:
    return concat(lit("<urn:page:"), concat_ws("", page_id), lit(":"), "sha1", lit(">"))


def _sanitize_target_uri(url: Column) -> Column:
    """Escape spaces and strip control characters from a URL to prevent header injection."""
    sanitized = regexp_replace(
        replace(trim(url), lit(" "), lit("%20")), r"\p{Cntrl}", ""
    )
    return coalesce(nullif(sanitized, lit("")), lit("about:blank"))


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header block, omitting null fields."""
    lines = (concat(lit(f"{name}: "), lit(value)) for name, value in fields.items())
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _extract_header_field(header: Column | str, name: str) -> Column:
    return nullif(regexp_extract(header, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1), lit(""))


def build_page_chunks(
    pages: DataFrame,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build one WARC record per page and return its chunks in order. See `archive_pages`."""
    payloads = pages.select(
        col("page_id").cast("long"),
        _sanitize_target_uri(sanitize_text("url")).alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumns({"sha1": sha1("payload"), "size": length("payload")})
    canonical_responses = checkpoint(
        payloads.where(col("size") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(
            F.max(struct("page_id", "url")).alias("response"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
        .drop("copies")
    )
    response = col("response")
    warc_date = f"{(fetched_at or datetime.now()).astimezone(UTC):%FT%TZ}"
    is_revisit = response.isNotNull() & ~response["page_id"].eqNullSafe(col("page_id"))
    stored_size = when(is_revisit, 0).otherwise(col("size"))
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": col("size"),
    }
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(response["page_id"])),
        "WARC-Refers-To-Target-URI": when(is_revisit, response["url"]),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length("http_header") + stored_size.cast("long"),
    }
    chunk_starts = sequence(lit(1), greatest(stored_size, lit(1)), lit(chunk_bytes))
    chunks = transform(
        chunk_starts,
        lambda start, index: struct(
            index.alias("chunk_number"),
            (stored_size - start < chunk_bytes).alias("is_last"),
            substring("payload", start, least(stored_size, lit(chunk_bytes))).alias(
                "data"
            ),
        ),
    )
    return (
        join_with_auto_broadcast(payloads, canonical_responses, ["sha1"], "left")
        .withColumn("record_id", _record_id(col("page_id")))
        .withColumn(
            "http_header", _format_header("HTTP/1.1 200 OK", http_fields).cast("binary")
        )
        .withColumn("warc_header", _format_header("WARC/1.1", warc_fields))
        .select("record_id", "warc_header", "http_header", inline(chunks))
    )


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> int:
    """Write one WARC record per row of `pages` to a new `output_dir` and return the record count.

    The payload is the full HTML in UTF-8, or empty if null. Among identical payloads of at least
    `min_revisit_bytes`, the page with the highest `page_id` becomes the response record and the
    others become revisit records referring to it. Duplicate rows of that page are also written as
    responses, and a null `page_id` sorts lowest. A missing `url` becomes `about:blank`. Other
    columns are ignored, and empty input produces an empty directory. Records are timestamped with
    `fetched_at`, which defaults to the current time.
    """
    chunks = build_page_chunks(pages, fetched_at, min_revisit_bytes, chunk_bytes)
    return write_chunks(chunks, output_dir, in_order=True)


def index_archived_pages(chunks: DataFrame) -> DataFrame:
    """Build an index with one row per page record from chunks read from an archive.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to`, `url`
    and `intact`, which indicates whether a response's payload matches the digest in its header.
    For a revisit record, the size and digest describe the referenced payload.
    """

    def parse_page_id(record_id: Column) -> Column:
        return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")

    record_type = _extract_header_field("warc_header", "WARC-Type")
    declared_digest = substring_index(
        _extract_header_field("warc_header", "WARC-Payload-Digest"), ":", -1
    )
    declared_size = _extract_header_field(
        col("http_header").cast("string"), "Content-Length"
    ).try_cast("long")
    is_revisit = record_type == "revisit"
    return chunks.where("is_last").select(
        parse_page_id(col("record_id")).alias("page_id"),
        when(is_revisit, declared_size)
        .otherwise(col("bytes_so_far"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(col("digest_so_far"))
        .alias("payload_digest"),
        record_type.alias("record_type"),
        parse_page_id(_extract_header_field("warc_header", "WARC-Refers-To")).alias(
            "refers_to"
        ),
        _extract_header_field("warc_header", "WARC-Target-URI").alias("url"),
        (is_revisit | (declared_digest == col("digest_so_far"))).alias("intact"),
    )
