"""Sharding by extendible hashing: only buckets over the byte limit split further."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerforge.llm.common import doc_key, settle, text_tag

HASH_BITS = 63
# Bits read at once: each round gives the directory up to this many more levels.
STEP = 8


def _prefix(bits: int) -> Column:
    """The first ``bits`` bits of the hash as a number."""
    return F.shiftrightunsigned("hash", 64 - bits) if bits else F.lit(0).cast("long")


def shard_documents(docs: DataFrame, limit_bytes: int) -> DataFrame:
    """The shard of each document: doc_id, n_bytes, shard, depth, shard_bytes.

    A shard is named by the hash bits its documents share (text of 0 and 1,
    ``depth`` of them). All documents start in one bucket; a bucket over
    ``limit_bytes`` splits on its next bit until each one fits. A single key
    over the limit keeps a shard of its own. n_bytes counts UTF-8 bytes, 0 for
    null text. The directory stays a distributed table: the number of shards
    grows with the data.
    """
    rows = settle(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(F.lit("shard"), doc_key(), text_tag()).alias("hash"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")))
    directory = None
    # Buckets that are still to be divided: depth bits long, all over the limit.
    open_at = 0
    pending = None
    while True:
        deepest = min(open_at + STEP, HASH_BITS)
        cells = rows if pending is None else rows.withColumn("bucket", _prefix(open_at)).join(
            pending.select("bucket"), "bucket", "left_semi")
        # One row for each fine cell, then each cell counts for all buckets that hold it.
        fine = cells.groupBy(_prefix(deepest).alias("cell")).agg(F.sum("n_bytes").alias("size"))
        levels = F.sequence(F.lit(open_at), F.lit(deepest))
        nested = (fine.withColumn("depth", F.explode(levels))
                  .withColumn("bucket", F.expr(f"shiftrightunsigned(cell, {deepest} - depth)"))
                  .groupBy("depth", "bucket").agg(F.sum("size").alias("size")))
        tree = settle(nested)
        parents = tree.select((F.col("depth") + 1).alias("depth"), F.col("bucket").alias("parent"),
                              F.col("size").alias("parent_size"))
        placed = (tree.withColumn("parent", F.expr("shiftrightunsigned(bucket, 1)"))
                  .join(parents, ["depth", "parent"], "left"))
        wanted = (F.col("parent_size") > limit_bytes) | (F.col("depth") == open_at)
        fits = (F.col("size") <= limit_bytes) | (F.col("depth") == HASH_BITS)
        found = placed.filter(wanted & fits).select("depth", "bucket", "size")
        directory = found if directory is None else directory.union(found)
        pending = tree.filter((F.col("depth") == deepest) & (F.col("size") > limit_bytes))
        if deepest == HASH_BITS or pending.isEmpty():
            break
        open_at = deepest
    return _look_up(rows, settle(directory), deepest)


def _look_up(rows: DataFrame, directory: DataFrame, deepest: int) -> DataFrame:
    """Each row's bucket: the one directory entry that is a prefix of its hash."""
    depths = [r[0] for r in directory.select("depth").distinct().collect()]  # at most HASH_BITS + 1
    keys = F.array(*[F.struct(F.lit(d).alias("depth"), _prefix(d).alias("bucket")) for d in sorted(depths)]) \
        if depths else F.array().cast("array<struct<depth:int,bucket:long>>")
    name = F.when(F.col("depth") == 0, "").otherwise(
        F.expr("substring(lpad(bin(bucket), 64, '0'), 65 - depth)"))
    return (rows.withColumn("key", F.explode(keys))
            .select("doc_id", "n_bytes", "key.depth", "key.bucket")
            .join(directory, ["depth", "bucket"])
            .select("doc_id", "n_bytes", name.alias("shard"), "depth", F.col("size").alias("shard_bytes")))


def write_shards(docs: DataFrame, shards: DataFrame, path: str) -> None:
    """Write the documents as one folder of Parquet files for each shard (ids must be unique)."""
    names = shards.select("doc_id", F.concat(F.lit("b"), "shard").alias("shard"))
    (docs.join(names, "doc_id").repartition("shard").write.partitionBy("shard").parquet(path))
