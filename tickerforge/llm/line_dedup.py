"""Line dedup: drop lines that many documents share, but for one place.

Hashes of normalised lines are range-partitioned with a secondary sort by
document and position. Each partition streams through its hashes, sees the
document that keeps a line first and marks the line in all later ones. What
comes back is a compressed bitmap per document, not text.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tickerforge.llm.common import doc_key, match_documents, settle, text_blocks, text_tag, unused_name

SPACE = b" \t\n\x0b\x0c\r"
LINE = "high long, low long, doc long, tag long, line int"


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """A 128-bit hash for each line whose key has ``min_chars`` code points or more.

    The key is the line without ASCII white space at both ends, A-Z lower-cased.
    """
    arrow = to_arrow_schema(T.StructType.fromDDL(LINE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "raw"):
                digests, lines, counts = [], [], []
                for raw in block.column("raw").to_pylist():
                    before = len(lines)
                    for at, line in enumerate(raw.lower().split(b"\n")):
                        key = line.strip(SPACE)
                        if len(key) >= min_chars and (len(key) >= 4 * min_chars
                                                      or len(key.decode("utf-8", "replace")) >= min_chars):
                            digests.append(xxhash.xxh3_128_digest(key))
                            lines.append(at)
                    counts.append(len(lines) - before)
                halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                row = np.repeat(np.arange(block.num_rows), counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.ascontiguousarray(halves[:, 0])), pa.array(np.ascontiguousarray(halves[:, 1])),
                     block.column("doc").take(pa.array(row)), block.column("tag").take(pa.array(row)),
                     pa.array(lines, pa.int32())], schema=arrow)

    raw = F.coalesce("text", F.lit("")).cast("binary").alias("raw")
    return docs.select(doc_key().alias("doc"), text_tag().alias("tag"), raw).mapInArrow(run, LINE)


def _marks(min_docs: int):
    """The streaming pass over one sorted partition.

    A hash's rows arrive largest document first. Those of later documents are
    passed on if ``min_docs`` documents hold the hash. The partition's first
    and last hash may go on in its neighbours: all their rows are passed on as
    ``open``.
    """
    arrow = to_arrow_schema(T.StructType.fromDDL(LINE + ", open boolean"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        first = True
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
                if not rows.shape[1]:
                    continue
                if held and (held[-1][:2, -1] == rows[:2, -1]).all():  # sorted: one hash throughout
                    held.append(rows)
                    continue
                held.append(rows)
            if not held:
                return
            rows = np.concatenate(held, axis=1)
            n = rows.shape[1]
            new_hash = np.ones(n, bool)
            new_hash[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
            new_doc = new_hash.copy()
            new_doc[1:] |= rows[2, 1:] != rows[2, :-1]
            starts = np.flatnonzero(new_hash)
            run_of = np.cumsum(new_hash) - 1
            docs = np.add.reduceat(new_doc.astype(np.int64), starts)
            rank = np.cumsum(new_doc) - np.cumsum(new_doc)[starts][run_of]
            is_open = np.zeros(n, bool)
            if first:
                is_open |= run_of == 0
            if batch is None:
                is_open |= run_of == run_of[-1]
                done = n
            else:
                done = starts[-1]
                held = [rows[:, done:]]
            first = first and not done
            pick = np.flatnonzero((is_open | ((docs[run_of] >= min_docs) & (rank > 0)))[:done])
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[i, pick]).cast(arrow.field(i).type) for i in range(5)]
                + [pa.array(is_open[pick])], schema=arrow)

    return run


def line_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``doc``, ``tag`` and ``keep`` for each document that loses lines.

    A line goes where its key has ``min_chars`` code points or more and
    stands in ``min_docs`` documents or more; the largest doc_id keeps all its
    copies. ``keep`` is a zlib-compressed bitmap by line number, 1 to keep;
    lines beyond its end stay. ``doc`` and ``tag`` are the keys of
    ``common.doc_key`` and ``common.text_tag``. A null doc_id ranks below all
    others; rows that repeat a doc_id count as one document.
    """
    order = [F.col("high"), F.col("low"), F.col("doc").desc()]
    ranked = (line_hashes(docs, min_chars).repartitionByRange(*order)
              .sortWithinPartitions(*order, "tag", "line"))
    marked = settle(ranked.mapInArrow(_marks(min_docs), LINE + ", open boolean"))
    undecided = marked.filter("open")
    # At most two hashes for each partition of the range sort.
    ends = undecided.groupBy("high", "low").agg(
        F.count_distinct("doc").alias("docs"), F.max("doc").alias("keeper"))
    decided = (undecided.join(F.broadcast(ends), ["high", "low"])
               .filter((F.col("docs") >= min_docs) & (F.col("doc") < F.col("keeper"))))
    lines = marked.filter("not open").select("doc", "tag", "line").union(decided.select("doc", "tag", "line"))
    return _bitmaps(lines.groupBy("doc", "tag").agg(F.collect_set("line").alias("lines")))


def _bitmaps(dropped: DataFrame) -> DataFrame:
    schema = "doc long, tag long, keep binary"
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def pack(lines: list[int]) -> bytes:
        keep = np.ones(max(lines) // 8 * 8 + 8, bool)  # whole bytes
        keep[lines] = False
        return zlib.compress(np.packbits(keep).tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = pa.array([pack(x) for x in batch.column("lines").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("tag"), maps], schema=arrow)

    return dropped.mapInArrow(run, schema)


def kept_lines(raw: bytes, keep: bytes | None) -> tuple[bytes, int, int]:
    """The text without its dropped lines, its number of lines, and how many went."""
    if keep is None:
        return raw, raw.count(b"\n") + 1, 0
    lines = raw.split(b"\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:len(lines)]
    gone = set(np.flatnonzero(bits == 0).tolist())
    return b"\n".join([x for i, x in enumerate(lines) if i not in gone]), len(lines), len(gone)


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, into: str = "_lines") -> DataFrame:
    """``docs`` as they came, with a new struct column ``into``: text, n_lines, n_dropped.

    Null text counts as one empty line.
    """
    matched, found = match_documents(docs, bitmaps, "left")
    raw = unused_name(docs, "_raw")
    joined = matched.select(*docs.columns, F.col(found)["keep"].alias(found),
                            F.coalesce("text", F.lit("")).cast("binary").alias(raw))
    result = T.StructType.fromDDL("text string, n_lines long, n_dropped long")
    schema = T.StructType(docs.schema.fields + [T.StructField(into, result)])
    arrow = to_arrow_schema(schema)
    n = len(docs.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, raw):
                texts, lines, dropped = zip(*map(kept_lines, block.column(n + 1).to_pylist(),
                                                 block.column(n).to_pylist()))
                made = pa.StructArray.from_arrays(
                    [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(lines, pa.int64()),
                     pa.array(dropped, pa.int64())], fields=list(arrow.field(n).type))
                yield pa.RecordBatch.from_arrays(block.columns[:n] + [made], schema=arrow)

    return joined.mapInArrow(run, schema)


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, into: str = "_lines") -> DataFrame:
    """``docs`` with the struct ``into`` of :func:`apply_bitmaps` after :func:`line_bitmaps`."""
    return apply_bitmaps(docs, line_bitmaps(docs, min_chars, min_docs), into)
