"""Write web pages as WARC records with payload deduplication, and read WARC archives."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.llm.sifting import filter_by_verdict
from stayline.llm.warc_source import FILE_BYTES, HEADERS_SCHEMA, SCHEMA, WarcDataSource
from stayline.operators.bounded import broadcast_if_small, join_lookup, salted_join
from stayline.sources import files
from stayline.sources.scratch import checkpoint

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
UNKNOWN_URL = "about:blank"
IS_PAGE_PREDICATE = "record_type in ('response', 'revisit')"


def register(spark: SparkSession) -> None:
    """Register the `warc` format with the session and enable filter pushdown for Python data sources.

    Spark 4.1 keeps one reader per loaded DataFrame, and it retains the most recently pushed filters. Callers using
    the format directly must therefore reload for each distinct filter; `read_warc` does not have this limitation.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str | None = None,
    payloads: bool = True,
) -> DataFrame:
    """Read a WARC file, or all archives under a directory, as one row per record.

    Only records matching `where` are returned. Predicates on header columns are pushed down to the reader, which
    skips decoding the blocks of non-matching records. If `payloads` is false, no blocks are decoded. Missing headers
    are null. A directory with no archives returns no rows, and a corrupt or truncated archive fails the job.
    """
    register(spark)
    partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    reader = spark.read.format("warc").schema(SCHEMA if payloads else HEADERS_SCHEMA)
    records = reader.option("partitionBytes", partition_bytes).load(
        files.qualify_path(spark, path)
    )
    # The nondeterministic filter blocks further pushdown, so all downstream queries can share the same reader.
    return records.filter(F.lit(True) if where is None else where).filter(
        F.spark_partition_id() >= 0
    )


def write_warc(
    records: DataFrame,
    path: str,
    compression: str = "gzip",
    file_bytes: int = FILE_BYTES,
) -> None:
    """Append records in the `read_warc` schema to a directory. `compression` is `gzip` or `none`."""
    register(records.sparkSession)
    writer = (
        records.write.format("warc")
        .mode("append")
        .options(compression=compression, fileBytes=file_bytes)
    )
    writer.save(files.qualify_path(records.sparkSession, path))


def pages_to_records(
    pages: DataFrame,
    collection: str = "pages",
    min_revisit_bytes: int = 0,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Convert each page to a WARC record with its UTF-8 HTML as the payload and `<urn:collection:id>` as the id.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes a
    `response`, and the others become `revisit` records that reference it and store only the HTTP head. Null HTML
    becomes an empty payload and a null URL becomes `about:blank`. Duplicate rows produce duplicate records. A page
    with a null id gets a random record id and is never referenced. Other columns are ignored, and empty input returns
    no records.

    The input is scanned twice. The first pass checkpoints ids, sizes and digests, which are used to identify and build
    the revisits. The second filters the pages down to the responses, so payloads are not shuffled.
    """
    payload = F.coalesce(html_column, F.lit("")).cast("binary")
    rows = pages.select(
        F.col(id_column).alias("id"),
        F.col(url_column).alias("url"),
        payload.alias("payload"),
    )
    key = F.struct("id", F.xxhash64("payload"))
    metadata = {"size": F.length("payload"), "sha1": F.sha1("payload")}
    digests = rows.withColumns(
        {**metadata, "key": key, "content": F.unhex(F.sha2("payload", 256))}
    )
    digests = checkpoint(digests.drop("payload"))

    groups = digests.filter(F.col("size") >= min_revisit_bytes).groupBy("content")
    originals = (
        groups.agg(F.max("id").alias("original"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
        .drop("n")
    )
    dedup_map = checkpoint(
        join_lookup(digests, originals, ["content"], "left").drop("content")
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
        F.col("id")
    )
    responses = filter_by_verdict(
        rows, key, dedup_map.select("key", ~is_revisit)
    ).withColumns(metadata)

    def format_record_id(column: str) -> Column:
        return F.concat(
            F.lit(f"<urn:{collection}:"),
            F.url_encode(F.col(column).cast("string")),
            F.lit(">"),
        )

    return responses.unionByName(
        dedup_map.filter(is_revisit), allowMissingColumns=True
    ).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        format_record_id("id").alias("record_id"),
        F.make_valid_utf8(F.coalesce("url", F.lit(UNKNOWN_URL))).alias("target_uri"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.concat(F.lit("sha1:"), _base32("sha1")).alias("payload_digest"),
        format_record_id("original").alias("refers_to"),
        F.when(
            is_revisit, F.create_map(F.lit("WARC-Profile"), F.lit(REVISIT_PROFILE))
        ).alias("headers"),
        F.concat(F.lit(HTTP_HEAD), F.col("size").cast("string")).alias("http_head"),
        "payload",
    )


def build_page_inventory(records: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and `url` per archived page.

    For responses, size and digest are computed from the payload as read. For revisits, they come from the headers,
    which describe the full payload.
    """
    is_revisit = F.col("record_type") == "revisit"
    declared_size = F.regexp_extract(
        "http_head", r"(?im)^content-length:\s*(\d+)", 1
    ).try_cast("bigint")
    declared_digest = F.substring_index("payload_digest", ":", -1)
    return records.filter(IS_PAGE_PREDICATE).select(
        _parse_page_id("record_id").alias("page_id"),
        F.when(is_revisit, declared_size)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(sha1_base32("payload"))
        .alias("payload_digest"),
        "record_type",
        _parse_page_id("refers_to").alias("refers_to"),
        F.col("target_uri").alias("url"),
    )


def records_to_pages(records: DataFrame) -> DataFrame:
    """Invert `pages_to_records`: return `page_id`, `url` and `html` for each response and revisit, keeping duplicates.

    A revisit takes the payload of the response it references: the maximum if several share that id, or null if there
    is none. Other record types and columns are ignored. The join is salted to handle skew, since most revisits may
    reference a single response.
    """
    page_columns = [
        _parse_page_id("record_id").alias("page_id"),
        F.col("target_uri").alias("url"),
    ]
    responses = records.filter(F.col("record_type") == "response")
    revisits = records.filter(F.col("record_type") == "revisit").select(
        *page_columns, "refers_to", "record_id"
    )
    referenced_ids = revisits.select("refers_to").distinct()
    broadcast_ids = broadcast_if_small(referenced_ids)
    payloads = responses.select(F.col("record_id").alias("refers_to"), "payload")
    referenced = payloads.join(
        referenced_ids if broadcast_ids is None else broadcast_ids,
        "refers_to",
        "left_semi",
    )
    originals = referenced.groupBy("refers_to").agg(F.max("payload").alias("payload"))
    resolved = salted_join(revisits, originals, ["refers_to"], "left").select(
        "page_id", "url", "payload"
    )
    pages = responses.select(*page_columns, "payload").union(resolved)
    return pages.select("page_id", "url", F.col("payload").cast("string").alias("html"))


def sha1_base32(content: Column | str) -> Column:
    """Return the SHA-1 digest of a value, encoded as RFC 4648 Base32."""
    return _base32(F.sha1(content))


def _base32(hex_digest: Column | str) -> Column:
    # Each group of 10 hex digits (40 bits) encodes to 8 Base32 characters.
    groups = F.regexp_extract_all(hex_digest, F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _parse_page_id(record_id_column: str) -> Column:
    return F.regexp_extract(record_id_column, r":([^:]*)>$", 1).try_cast("bigint")
