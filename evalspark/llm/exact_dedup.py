"""Exact de-duplication of a batch of documents against an earlier snapshot.

The snapshot never changes, so its digests are kept as static binary fuse
filters. A new batch is first grouped by itself. Its digests are then screened
by the filters: most are new and leave at once; only the possible repeats are
joined with the snapshot's digests, and the texts of confirmed ones are compared
byte by byte.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evalspark.llm.common import corpus_table, ship_package, written
from evalspark.llm.fuse_filter import build_filter, may_contain

BLANKS = r"[\x20\x09-\x0D]+"
FILTER_KEYS = 100_000
GROUPS = "digest binary, key long, n long, points long, first_id long"


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null is the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, "")


def copy_groups(rows: DataFrame) -> DataFrame:
    """One row per digest: its rows, and the id of the longest original (the smallest id of equally long ones).

    Both steps aggregate before they shuffle, so a text that makes up a third
    of the table costs a few rows a task.
    """
    by_length = rows.groupBy("digest", "points").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id"))
    best = F.max(F.struct("points", (-F.col("first_id")).alias("least"))).alias("best")
    return (
        by_length.groupBy("digest")
        .agg(F.sum("n").alias("n"), best)
        .select("digest", F.xxhash64("digest").alias("key"), "n", "best.points", (-F.col("best.least")).alias("first_id"))
    )


def screen(incoming: DataFrame, snapshot: DataFrame) -> DataFrame:
    """``incoming`` with a column ``possible``: false if its ``key`` is surely not in ``snapshot``.

    Keys are spread over buckets of about 100,000, each with a filter of its own.
    """
    ship_package(incoming.sparkSession)
    buckets = snapshot.count() // FILTER_KEYS + 1
    bucket = F.pmod(F.col("key"), F.lit(buckets)).alias("bucket")

    def build(keys: pa.Table) -> pa.Table:
        stored = build_filter(keys["key"].to_numpy())
        return pa.table({"bucket": keys["bucket"][:1], "filter": pa.array([stored], pa.binary())})

    def probe(filters: pa.Table, rows: pa.Table) -> pa.Table:
        stored = filters["filter"][0].as_py() if filters.num_rows else b""
        return rows.drop_columns("bucket").append_column("possible", pa.array(may_contain(stored, rows["key"].to_numpy())))

    filters = snapshot.select("key", bucket).groupBy("bucket").applyInArrow(build, "bucket long, filter binary")
    rows = incoming.select("*", bucket).groupBy("bucket")
    return filters.groupBy("bucket").cogroup(rows).applyInArrow(probe, f"{GROUPS}, possible boolean")


def merge_groups(snapshot: DataFrame, screened: DataFrame) -> DataFrame:
    """Groups of both sides, with a column ``shared`` where a digest is in both."""
    old, new = snapshot.alias("old"), screened.where("possible").alias("new")
    newer = F.col("old.digest").isNull() | (
        F.struct("new.points", -F.col("new.first_id")) > F.struct("old.points", -F.col("old.first_id"))
    )
    count = F.coalesce("old.n", F.lit(0)) + F.coalesce("new.n", F.lit(0))
    joined = old.join(new, F.col("old.digest") == F.col("new.digest"), "full").select(
        F.coalesce("old.digest", "new.digest").alias("digest"),
        count.alias("n"),
        F.when(newer, F.col("new.first_id")).otherwise(F.col("old.first_id")).alias("first_id"),
        (F.col("old.digest").isNotNull() & F.col("new.digest").isNotNull()).alias("shared"),
    )
    return joined.unionByName(screened.where("not possible").select("digest", "n", "first_id", F.lit(False).alias("shared")))


def check_bytes(texts: DataFrame, groups: DataFrame) -> None:
    """Raise ``ValueError`` if texts of a digest found on both sides differ in any byte.

    ``texts`` has the normalised texts with their digests. Equal texts are
    collapsed in each task before they are shuffled.
    """
    shared = groups.where("shared").select("digest")
    distinct = texts.join(shared, "digest", "left_semi").groupBy("text").count()
    different = distinct.groupBy(F.sha2("text", 256).alias("digest")).count().where("count > 1").take(1)
    if different:
        raise ValueError(f"different texts share the digest {different[0]['digest']}")


def mark_copies(
    docs: DataFrame, in_snapshot: Column, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Which row stays of each group of texts that differ in ASCII white space at most.

    The rows where ``in_snapshot`` is true are the earlier snapshot, the others
    the new batch. Of a group, the row with the most code points in its
    original text stays, and of equally long ones that with the smallest id.
    Per row: doc_id, keep_id, group_size, kept and text_sha256 of the normalised
    text. A null text is empty. Rows that repeat the kept id with the same text
    are all kept; a null id sorts last. An empty table gives an empty result.
    """
    text = F.col(text_column).cast("string")
    rows = written(
        docs.select(
            F.col(id_column).cast("long").alias("doc_id"),
            F.unhex(F.sha2(normalised(text), 256)).alias("digest"),
            F.coalesce(F.char_length(text), F.lit(0)).cast("long").alias("points"),
            F.coalesce(in_snapshot, F.lit(False)).alias("earlier"),
        ),
        "digests",
    )
    snapshot = written(copy_groups(rows.where("earlier")), "snapshot")
    batch = copy_groups(rows.where("not earlier"))
    groups = written(merge_groups(snapshot, written(screen(batch, snapshot), "screened")), "groups")
    texts = docs.select(normalised(text).alias("text"))
    check_bytes(texts.select("text", F.unhex(F.sha2("text", 256)).alias("digest")), groups)
    return rows.join(groups, "digest").select(
        "doc_id",
        F.col("first_id").alias("keep_id"),
        F.col("n").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("first_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def halves(id_column: str = "doc_id") -> Column:
    """True for about half of the ids, whatever their order."""
    return F.pmod(F.xxhash64(id_column), F.lit(2)) == 0


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents: one half of the ids is the snapshot, the other the new batch."""
    return mark_copies(corpus_table(spark, folder, "documents"), halves())
