"""Corpus jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

A data folder holds ``documents.parquet`` (doc_id, text, lang, source,
n_chars) and ``labels.parquet`` (doc_id, quality, toxic). Jobs that count
tokens find their vocabulary files in the folder that TOKENIZER_DIR names,
unless a file is given.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.llm import (
    disclosure, exact_dedup, fingerprints, infilling, line_dedup, mixing, near_dedup, packing, quality_model,
    quality_rules, sharding, token_counts,
)
from tickerforge.llm.common import NO_ID, doc_key, text_tag

SHARD_BYTES = 16 << 20


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document, how many go as shared with others, and a digest of the text that stays."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_shared_lines(docs).select(
        "doc_id", "_lines.n_lines", "_lines.n_dropped",
        F.sha2(F.col("_lines.text").cast("binary"), 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited one, and how near they and the next document are."""
    made = fingerprints.edited_fingerprints(_table(spark, data_dir, "documents"))
    return made.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"),
                                    tokenizer_file or vocabulary_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for each document; a third of the ids is held out from training to measure it."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = _table(spark, data_dir, "labels").select("doc_id", "quality").filter(~held_out)
    scored = quality_model.score_quality(
        _table(spark, data_dir, "documents"), labels,
        [F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out")])
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from each document."""
    plan = mixing.mixing_plan(_table(spark, data_dir, "documents"))
    return (plan.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))))
            .select(F.expr(f"nullif(doc, {NO_ID})").alias("doc_id"), "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken"), "source"))


def document_shards(spark: SparkSession, data_dir: str, limit_bytes: int = SHARD_BYTES) -> DataFrame:
    """The shard of each document, none over the byte limit."""
    return sharding.shard_documents(_table(spark, data_dir, "documents"), limit_bytes)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 512 tokens."""
    keep = [F.col("doc_id").cast("long").alias("doc_id"),
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")]
    counted = token_counts.count_tokens(_table(spark, data_dir, "documents"),
                                        tokenizer_file or vocabulary_file("byte_bpe_50k.json"), keep)
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the smallest id of its group of near copies."""
    groups = near_dedup.near_duplicates(_table(spark, data_dir, "documents"), words=4, radius=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts that describe each document and whether the quality rules keep it."""
    verdicts = quality_rules.judge_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept", "score")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of the places and all spans to mask."""
    docs = _table(spark, data_dir, "documents")
    kinds = list(disclosure.KINDS)
    rank = F.array_position(F.array(*[F.lit(k) for k in [*kinds, disclosure.TERM]]), F.col("kind"))
    listed = disclosure.private_spans(docs).groupBy("doc", "tag").agg(
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in kinds],
        F.array_sort(F.collect_list(F.struct(rank.alias("rank"), "start", F.concat_ws(
            ":", "kind", "start", "end").alias("span")))).alias("spans"))
    base = F.filter("spans", lambda s: s["rank"] <= len(kinds))
    ids = docs.select("doc_id", doc_key().alias("doc"), text_tag().alias("tag"))
    return ids.join(listed, ["doc", "tag"], "left").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *[F.coalesce(f"n_{k}", F.lit(0).cast("long")).alias(f"n_{k}") for k in kinds],
        F.sha2(F.coalesce(F.array_join(base["span"], ","), F.lit("")).cast("binary"), 256).alias("base_sha256"),
        F.coalesce(F.array_join(F.col("spans.span"), ","), F.lit("")).alias("spans"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each text, and how many share it.

    The documents are taken into a new index in two loads, the lower ids
    first, as a corpus grows; the second is matched against the first.
    """
    marked = exact_dedup.digests(_table(spark, data_dir, "documents"))
    index = exact_dedup.DigestIndex(spark, f"{spark.sparkContext.getCheckpointDir()}/digests-{uuid.uuid4().hex}")
    ids = marked.agg(F.expr("percentile_approx(doc_id, 0.5)")).first()[0]
    older = F.coalesce(F.col("doc_id") <= ids, F.lit(False)) if ids is not None else F.lit(False)
    index.add(marked.filter(older))
    index.add(marked.filter(~older))
    return exact_dedup.copies(marked, index).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged for infilling, and digests of the result and of the text restored from it."""
    return infilling.fill_in_middle(_table(spark, data_dir, "documents")).drop("output")
