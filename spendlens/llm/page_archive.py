"""Reading and writing web pages as WARC files, with payload deduplication."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.expressions import let, text_or_empty
from spendlens.llm.rows import broadcast_if_small, materialize
from spendlens.llm.warc import read_warc, write_warc

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# The base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
    **options,
) -> None:
    """Write one WARC record per row of `pages`, which must have `page_id`, `url` and `html`.

    The payload is the UTF-8 encoded HTML. When pages share a payload of at least
    `min_revisit_bytes`, the one with the highest id is written as the response and the rest as
    revisit records referencing it. `fetched_at` defaults to now. `options` are passed to `write_warc`.

    Null HTML is treated as empty, and long HTML is not truncated. Null URLs are written as
    `about:blank`. Null ids rank lowest. Duplicate rows produce identical records, so rows tied for
    the highest id are all responses. Empty input gives an empty directory. Other columns are ignored.
    """
    payloads = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    ).withColumn("sha256", F.sha2("payload", 256))
    originals = materialize(
        payloads.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha256")
        .agg(F.max("page_id").alias("original_id"), F.count("*").alias("pages"))
        .filter("pages > 1")
    )

    is_revisit = F.expr(
        "original_id IS NOT NULL AND original_id IS DISTINCT FROM page_id"
    )
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload")).cast(
        "binary"
    )
    date = (fetched_at or datetime.now(UTC)).astimezone(UTC)
    extra_headers = {
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "Page-ID": F.col("page_id").cast("string"),
        "Refers-To-Page-ID": F.when(is_revisit, F.col("original_id").cast("string")),
    }
    records = payloads.join(broadcast_if_small(originals), "sha256", "left").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        F.lit(f"{date:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.coalesce("url", F.lit("about:blank")).alias("target_uri"),
        F.concat(F.lit("sha1:"), base32_sha1(F.col("payload"))).alias("payload_digest"),
        F.when(is_revisit, _record_id("original_id")).alias("refers_to"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.map_from_arrays(
            F.lit([*extra_headers]), F.array(*extra_headers.values())
        ).alias("headers"),
        F.when(is_revisit, http_header)
        .otherwise(F.concat(http_header, "payload"))
        .alias("block"),
    )
    write_warc(records, output_dir, **options)


def read_pages(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read the response and revisit records that `archive_pages` wrote under `path`.

    Returns `page_id`, `url`, `record_type`, `payload` (null for revisits), `refers_to` (the
    response's page id; null for responses), `payload_bytes` and `payload_digest`. The last two
    describe the full payload: they are computed for responses and read from headers for revisits.
    """
    header_cols = [
        "page_id",
        "refers_to_page_id",
        "record_type",
        "target_uri",
        "payload_digest",
    ]
    is_page = F.col("record_type").isin("response", "revisit")
    payload = F.when(F.col("record_type") == "response", F.col("payload"))
    recorded_bytes = F.col("http_headers")["content-length"].try_cast("long")
    recorded_digest = F.substring_index("payload_digest", ":", -1)
    return read_warc(
        spark, path, [*header_cols, "http_headers", "payload"], is_page, **options
    ).select(
        F.col("page_id").try_cast("long"),
        F.col("target_uri").alias("url"),
        "record_type",
        payload.alias("payload"),
        F.col("refers_to_page_id").try_cast("long").alias("refers_to"),
        F.coalesce(F.length(payload), recorded_bytes).alias("payload_bytes"),
        F.coalesce(base32_sha1(payload), recorded_digest).alias("payload_digest"),
    )


def base32_sha1(data: Column) -> Column:
    """Return the SHA-1 digest in uppercase base32. Every 10 hex digits map to 8 base32 digits."""

    def hex_to_base32(digest: Column) -> Column:
        parts = (
            F.conv(F.substring(digest, pos, 10), 16, 32) for pos in range(1, 40, 10)
        )
        return F.concat(*(F.lpad(part, 8, "0") for part in parts))

    return F.translate(let(F.sha1(data), hex_to_base32), _CONV_DIGITS, _BASE32_DIGITS)


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so a revisit can reference its response without a lookup."""
    digest = F.md5(F.concat_ws(":", page_id_col, "sha256"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
