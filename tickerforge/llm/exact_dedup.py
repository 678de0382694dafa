"""Exact dedup: an index of text digests on disk that every load of documents is matched against.

The index is a Parquet table, bucketed and sorted by digest, so a load of new
documents is shuffled to it once and the index itself never moves. Texts count
as equal where they are identical once each run of white space is one space.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.llm.common import settle, unused_name
from tickerforge.sources.tables import path_exists

SPACES = r"[\x20\x09-\x0D]+"
HOT_SHARE = 1000  # a digest with at least one in this many rows is hot, so there are at most this many


def digest_of(text: str):
    """The 32 bytes of SHA-256 of the text with single spaces; null is empty."""
    plain = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACES, " ")
    return F.unhex(F.sha2(plain.cast("binary"), 256))


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``digest`` of each row, stored in the shared folder, as several steps read them."""
    return settle(docs.select(F.col("doc_id").cast("long").alias("doc_id"), digest_of("text").alias("digest")))


class DigestIndex:
    """One row for each text ever loaded: its ``digest`` and ``keep_id``, the document that stands for it.

    ``folder`` must be one that all executors reach. An index that exists is
    opened as it was made; a new one gets ``buckets`` buckets, by default as
    many as the session has shuffle partitions. Choose them so that a bucket
    of 50 bytes a text stays below a few hundred megabytes.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self.spark, self.name = spark, f"digests_{uuid.uuid4().hex}"
        layout = f"{folder}/layout"
        if not path_exists(spark, layout):
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            spark.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(layout)
        buckets = spark.read.parquet(layout).first().buckets
        spark.sql(f"""CREATE TABLE {self.name} (digest BINARY, keep_id BIGINT) USING parquet
                      CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS
                      LOCATION '{folder}/rows'""")

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, marked: DataFrame) -> None:
        """Append the texts of a load that the index lacks; the smallest doc_id of each stands for it.

        ``marked`` comes from :func:`digests`. Copies within the load are
        reduced before the shuffle. Adding a load again changes nothing.
        """
        firsts = marked.groupBy("digest").agg(F.min("doc_id").alias("keep_id"))
        firsts.join(self.rows().hint("merge"), "digest", "left_anti").write.insertInto(self.name)


def copies(marked: DataFrame, index: DigestIndex) -> DataFrame:
    """doc_id, digest, keep_id, group_size and kept for each row of a load that the index has taken in.

    ``group_size`` counts the rows of ``marked`` with the text. ``kept`` is
    true for the row that stands for its text; rows that repeat it, id
    included, share the mark. A row without id stays only where no row with
    the text has one. Texts with many copies are joined by broadcast, the few
    that there can be, so that no task receives all copies of a text.
    """
    sizes = marked.groupBy("digest").agg(F.count("*").alias("group_size"))
    groups = settle(sizes.join(index.rows(), "digest"))
    hot = groups.filter(F.col("group_size") * HOT_SHARE >= marked.count())
    often = marked.join(F.broadcast(hot), "digest")
    seldom = marked.join(F.broadcast(hot.select("digest")), "digest", "left_anti").join(groups, "digest")
    return often.unionByName(seldom).select(
        "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def unique_documents(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that stand for their text in the index, each once, with all columns."""
    digest, doc = (unused_name(docs, name) for name in ("digest", "doc"))
    stand = index.rows().select(F.col("digest").alias(digest), F.col("keep_id").alias(doc))
    keyed = docs.withColumns({digest: digest_of("text"), doc: F.col("doc_id").cast("long")})
    # The id is part of the key, so the copies of one text spread over many tasks.
    same = (keyed[digest] == stand[digest]) & keyed[doc].eqNullSafe(stand[doc])
    return keyed.join(stand, same, "left_semi").dropDuplicates([digest]).select(*docs.columns)
