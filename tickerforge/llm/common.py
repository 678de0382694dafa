"""Helpers the corpus operators share: lineage cuts, text measures, running totals."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Texts are handed to Python code in blocks of about this many bytes, so a
# task's memory does not depend on how long the documents of a batch are.
BLOCK_BYTES = 2_000_000
# Stands for a missing doc_id where rows are matched: below every real id.
NO_ID = -(2**63)


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there.

    The folder is ``spark.checkpoint.dir``; a session without that setting
    gets one inside its warehouse, which executors share as well.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = context.getConf().get("spark.checkpoint.dir") or (
            spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
        context.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def doc_key() -> Column:
    """The document id with a stand-in for null, so that rows can be matched on it."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))


def text_tag() -> Column:
    """A hash of the text: tells apart rows that repeat a doc_id with another text."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or where ``df`` has such a column, a longer name that is free."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def match_documents(docs: DataFrame, found: DataFrame, how: str = "inner") -> tuple[DataFrame, str]:
    """``docs`` joined with ``found`` on its ``doc`` and ``tag``, and the name of the struct that holds the found row.

    The two keys come first and have free names too, so ``docs`` may have any columns.
    """
    doc, tag, row = (unused_name(docs, name) for name in ("_doc", "_tag", "_found"))
    rows = found.select(F.col("doc").alias(doc), F.col("tag").alias(tag), F.struct(*found.columns).alias(row))
    return docs.withColumns({doc: doc_key(), tag: text_tag()}).join(rows, [doc, tag], how), row


def text_blocks(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``BLOCK_BYTES`` of text, one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    ends = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + BLOCK_BYTES, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def measure_texts(docs: DataFrame, keep: Sequence[Column | str], fields: str,
                  start: Callable[[], Callable[[list[bytes]], Iterable[Sequence]]]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and, for each text, the measured ``fields``.

    ``start()`` runs once in each task and returns the measure: a function
    that takes a list of whole texts (UTF-8 bytes, null as empty) and yields
    one tuple of values for each.
    """
    frame = docs.select(*keep, F.coalesce("text", F.lit("")).cast("binary").alias("_text"))
    added = T.StructType.fromDDL(fields)
    schema = T.StructType(frame.schema.fields[:-1] + added.fields)
    arrow = to_arrow_schema(schema)
    kept = len(frame.columns) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = start()
        for batch in batches:
            for block in text_blocks(batch, "_text"):
                rows = list(measure(block.column(kept).to_pylist()))
                values = [pa.array(v, arrow.field(kept + i).type) for i, v in enumerate(zip(*rows))]
                yield pa.RecordBatch.from_arrays(
                    [block.column(i).cast(arrow.field(i).type) for i in range(kept)] + values,
                    schema=arrow)

    return frame.mapInArrow(run, schema)


def running_total(df: DataFrame, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over all rows up to each one in ``order``.

    Rows are range-partitioned and sorted by ``order``, so a frequent leading
    key spreads over many partitions. One number per partition, its sum, goes
    through the driver; each partition then counts on from those before it.
    """
    ranked = settle(df.repartitionByRange(*order).sortWithinPartitions(*order))
    numbered = ranked.withColumn("_part", F.spark_partition_id())
    sums = dict(numbered.groupBy("_part").agg(F.sum(value)).collect())
    parts = sorted(sums)
    before = dict(zip(parts, itertools.accumulate((sums[p] or 0 for p in parts), initial=0)))
    schema = T.StructType(ranked.schema.fields + [T.StructField(name, T.LongType())])
    arrow = to_arrow_schema(schema)
    at = ranked.columns.index(value)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if total is None:
                total = before[batch.column(batch.num_columns - 1)[0].as_py()]
            sums = total + np.cumsum(pc.fill_null(batch.column(at), 0).to_numpy(zero_copy_only=False))
            total = int(sums[-1])
            yield pa.RecordBatch.from_arrays(
                batch.columns[:-1] + [pa.array(sums, pa.int64())], schema=arrow)

    return numbered.mapInArrow(run, schema)


def bounded_sample(rows: DataFrame, key: str, bound: int) -> DataFrame:
    """All ``rows``, or where there are more than ``bound``, about ``bound`` of them.

    The choice hangs on a hash of ``key`` alone, so reruns agree.
    """
    n = rows.count()
    if n <= bound:
        return rows
    return rows.filter(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < int(bound / n * (1 << 30)))
