"""Web pages as WARC archives: writing with segmented records, and reading them back.

Pages are stored as HTTP responses with chunked transfer framing. A record whose
block is longer than a segment is continued in further records, which a reader
finds by the identifier of the first and joins in the order of their numbers.
A page whose payload equals that of another is stored as a reference to it.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evalspark.llm.common import corpus_table, map_batches, scratch_path, written

SHARED_BYTES = 1000
CHUNK_BYTES = 8 << 10
# The profile that the standard names for revisits of an equal payload.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SEGMENT_BYTES = 32 << 10
RECORDS_PER_FILE = 2048
LINE = "\r\n"
HTTP_HEAD = LINE.join(
    ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Transfer-Encoding: chunked", "", ""]
)
RECORDS = (
    "record_id string, record_type string, page_id long, url string, digest string, refers_to string, "
    "segment int, origin string, total_length long, block binary"
)


def _pieces(data: Column, size: int) -> Column:
    """The bytes cut into pieces of ``size``; none for no bytes."""
    count = F.ceil(F.octet_length(data) / size).cast("int")
    cut = F.transform(F.sequence(F.lit(0), count - 1), lambda k: F.substring(data, k * size + 1, F.lit(size)))
    return F.when(count > 0, cut).otherwise(F.array().cast("array<binary>"))


def _chunked(payload: Column) -> Column:
    """The payload in chunked transfer framing."""
    chunk = lambda c: F.concat(F.hex(F.octet_length(c)), F.lit(LINE), c.cast("string"), F.lit(LINE))
    return F.concat(F.array_join(F.transform(_pieces(payload, CHUNK_BYTES), chunk), ""), F.lit(f"0{LINE}{LINE}"))


def _record_id(page_id: Column, digest: Column) -> Column:
    name = F.md5(F.concat_ws("|", page_id.cast("string"), digest).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(LINE)), F.lit(""))


def write_archives(
    pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> None:
    """Write one record per page, and continuations, as gzipped WARC files.

    The payload is the page in UTF-8; null is empty. Of equal payloads of at
    least 1,000 bytes the page with the largest id is stored, and the others are
    revisits that name it. Line breaks in a url are left out of its header.
    """
    payload = F.coalesce(F.col(html_column).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    large = rows.where(F.octet_length("payload") >= SHARED_BYTES).groupBy("digest")
    shared = written(large.agg(F.max("page_id").alias("kept_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "shared")
    rows = rows.join(shared, "digest", "left")
    revisit = F.col("kept_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept_id"))
    block = F.when(revisit, F.lit("")).otherwise(F.concat(F.lit(HTTP_HEAD), _chunked(F.col("payload")))).cast("binary")
    blocks = rows.select(
        "page_id",
        F.regexp_replace("url", r"[\r\n]+", "").alias("url"),
        "digest",
        F.when(revisit, "revisit").otherwise("response").alias("kind"),
        _record_id(F.col("page_id"), F.col("digest")).alias("record_id"),
        F.when(revisit, _record_id(F.col("kept_id"), F.col("digest"))).alias("refers_to"),
        F.octet_length(block).alias("total"),
        F.when(revisit, F.array(F.lit(b""))).otherwise(_pieces(block, SEGMENT_BYTES)).alias("pieces"),
    )
    parts = blocks.select("*", F.size("pieces").alias("count"), F.posexplode("pieces").alias("at", "piece"))
    first, number = F.col("at") == 0, F.col("at") + 1
    continued_id = F.concat(F.expr("left(record_id, length(record_id) - 1)"), F.lit("-"), number.cast("string"), F.lit(">"))
    record = F.concat(
        F.lit(f"WARC/1.1{LINE}"),
        _field("WARC-Type", F.when(first, F.col("kind")).otherwise("continuation")),
        _field("WARC-Record-ID", F.when(first, F.col("record_id")).otherwise(continued_id)),
        _field("WARC-Date", F.lit("2000-01-01T00:00:00Z")),
        _field("WARC-Target-URI", F.col("url")),
        _field("Page-ID", F.col("page_id")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _field("WARC-Refers-To", F.col("refers_to")),
        _field("WARC-Profile", F.when(F.col("refers_to").isNotNull(), F.lit(SAME_PAYLOAD))),
        _field("WARC-Segment-Number", F.when(F.col("count") > 1, number)),
        _field("WARC-Segment-Origin-ID", F.when(~first, F.col("record_id"))),
        _field("WARC-Segment-Total-Length", F.when((F.col("count") > 1) & (number == F.col("count")), F.col("total"))),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", F.octet_length("piece")),
        F.lit(LINE),
        F.col("piece").cast("string"),
    )
    writer = parts.select(record.alias("value")).write.option("lineSep", LINE + LINE).option("compression", "gzip")
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(data: bytes) -> Iterator[dict]:
    """Header fields (names in lower case) and ``block`` of each record of an archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8").split(LINE)[1:]
        fields = {name.lower(): value for name, value in (x.split(": ", 1) for x in lines)}
        at = end + 4 + int(fields["content-length"])
        yield fields | {"block": data[end + 4 : at]}
        at += 4


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives at ``path``, continuations as records of their own."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda text: None if text is None else int(text)
        names = ["record_id", "record_type", "page_id", "url", "digest", "refers_to", "segment", "origin", "total_length", "block"]
        types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.string(), pa.int64(), pa.binary()]
        schema = pa.schema(list(zip(names, types)))
        for batch in batches:
            for content in batch.column(0):
                rows = [
                    {
                        "record_id": r["warc-record-id"],
                        "record_type": r["warc-type"],
                        "page_id": number(r.get("page-id")),
                        "url": r.get("warc-target-uri"),
                        "digest": r["warc-payload-digest"].removeprefix("sha1:"),
                        "refers_to": r.get("warc-refers-to"),
                        "segment": number(r.get("warc-segment-number")),
                        "origin": r.get("warc-segment-origin-id"),
                        "total_length": number(r.get("warc-segment-total-length")),
                        "block": r["block"],
                    }
                    for r in parse_records(gzip.decompress(content.as_py()))
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return map_batches(files, parse, RECORDS)


def reassembled(records: DataFrame) -> DataFrame:
    """Responses and revisits with their whole block.

    Segments are grouped by the identifier of their first record and joined in
    the order of their numbers. ``complete`` is false, and the block null, if
    they do not add up to the stated length. Repeated records, such as those of
    repeated pages, come back as often as they were stored.
    """
    keep = ["record_id", "record_type", "page_id", "url", "digest", "refers_to"]
    whole = records.where("segment is null").select(*keep, "block", F.lit(True).alias("complete"))
    head = F.when(F.col("segment") == 1, F.struct(*keep))
    grouped = (
        records.where("segment is not null")
        .groupBy(F.coalesce("origin", "record_id").alias("first_record"))
        .agg(
            F.array_sort(F.collect_set(F.struct("segment", "block"))).alias("parts"),
            F.max("total_length").alias("total"),
            F.collect_list(head).alias("heads"),
        )
        .withColumn("block", F.array_join(F.transform("parts", lambda p: p["block"].cast("string")), "").cast("binary"))
        .withColumn("complete", F.coalesce(F.octet_length("block") == F.col("total"), F.lit(False)))
        .select(F.explode("heads").alias("head"), F.when(F.col("complete"), F.col("block")).alias("block"), "complete")
    )
    return whole.unionByName(grouped.select("head.*", "block", "complete"))


def http_payload(block: bytes) -> bytes:
    """Body of an HTTP response, with its chunked framing taken off."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while size := int(body[at : (end := body.index(b"\r\n", at))].split(b";")[0], 16):
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size
    return b"".join(parts)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Stored pages: record_id, record_type, page_id, url, digest, refers_to, complete and payload (null for a revisit)."""

    @F.arrow_udf("binary")
    def payload(blocks: pa.Array) -> pa.Array:
        return pa.array([http_payload(b.as_py()) if b.is_valid else None for b in blocks], pa.binary())

    found = reassembled(read_records(spark, path))
    block = F.when(F.col("record_type") == "response", F.col("block"))
    return found.withColumn("payload", payload(block)).drop("block")


def archive_index(stored: DataFrame) -> DataFrame:
    """What an archive holds of each page: page_id, payload_bytes, payload_digest, record_type, refers_to and url.

    Size and digest are those of the payload as read; a revisit has them from
    the response it refers to, whose page_id is in ``refers_to``.
    """
    rows = written(
        stored.select("record_id", "record_type", "page_id", "url", "refers_to", F.octet_length("payload").cast("long").alias("bytes"), F.sha1("payload").alias("sha1")),
        "archive-index",
    )
    responses = rows.where("record_type = 'response'")
    known = responses.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.max("page_id").alias("kept_id"), F.max("bytes").alias("kept_bytes"), F.first("sha1").alias("kept_sha1")
    )
    named = rows.where("record_type = 'revisit'").select("refers_to").distinct()
    known = written(known.join(named, "refers_to"), "revisited")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
    revisits = rows.where("record_type = 'revisit'").join(known, "refers_to", "left").select(
        "page_id", F.col("kept_bytes"), F.col("kept_sha1"), "record_type", F.col("kept_id"), "url"
    )
    own = responses.select("page_id", "bytes", "sha1", "record_type", F.lit(None).cast("long"), "url")
    return own.toDF(*columns).union(revisits.toDF(*columns))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Store all pages as WARC archives and report what reading them back gives."""
    path = scratch_path(spark, "warc")
    write_archives(corpus_table(spark, folder, "pages"), path)
    return archive_index(read_pages(spark, path))
