"""Document fingerprints: a homomorphic hash of the multiset of paragraphs.

A paragraph hashes to a wide vector; a document is the sum of its paragraphs'
vectors, each lane modulo 2**16. Sums do not depend on order, and a paragraph
can be added to or taken from a fingerprint without the rest of the text.

The first lanes hold hashes of whole paragraphs and tell texts apart. The
others sum a vector of signs for each sentence, or part of a long one, so that the squared distance
of two fingerprints estimates how many sentences the texts do not share.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tickerforge.llm.common import doc_key, text_blocks, text_tag

IDENTITY_LANES, SIGN_LANES = 16, 256
SENTENCE_END = re.compile(r"(?<=[.!?]) ")
LONG, REACH = 200, 16  # longer sentences are cut, at places more than REACH characters apart


def pieces(sentence: str) -> list[str]:
    """The sentence, or the parts of a long one: lists, logs and many scripts have no such marks.

    A cut hangs on the characters near it alone, so an edit leaves the other parts as they were.
    """
    if len(sentence) <= LONG:
        return [sentence]
    codes = np.frombuffer(sentence.encode("utf-32-le"), "<u4")
    mixed = codes[:-3] * np.uint32(0x9E3779B1) + codes[1:-2] * np.uint32(0x85EBCA77) \
        + codes[2:-1] * np.uint32(0xC2B2AE3D) + codes[3:] * np.uint32(0x27D4EB2F)
    mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
    # Places whose hash is the highest around; a run of one character has none.
    highest = np.lib.stride_tricks.sliding_window_view(mixed, REACH).max(axis=1)
    centre = mixed[REACH:-REACH]
    cuts = np.flatnonzero((centre > highest[:len(centre)]) & (centre >= highest[REACH + 1:])) + REACH
    return [sentence[a:b] for a, b in zip([0, *cuts], [*cuts, len(sentence)])]


def text_vector(text: str) -> np.ndarray:
    """The fingerprint of a whole text: unsigned 16-bit lanes."""
    paragraphs = text.split("\n")
    whole = np.frombuffer(b"".join([blake2b(p.encode(), digest_size=2 * IDENTITY_LANES).digest()
                                    for p in paragraphs]), "<u2").reshape(-1, IDENTITY_LANES)
    # Blank lines are in any text and say nothing about likeness.
    sentences = [s for p in paragraphs for long in SENTENCE_END.split(p) for s in pieces(long) if s.strip()]
    total = np.zeros(SIGN_LANES, np.int64)
    for at in range(0, len(sentences), 8192):
        part = sentences[at:at + 8192]
        bits = np.frombuffer(b"".join([blake2b(s.encode(), digest_size=SIGN_LANES // 8, person=b"sentence").digest()
                                       for s in part]), np.uint8).reshape(len(part), -1)
        total += 2 * np.unpackbits(bits, axis=1).sum(axis=0, dtype=np.int64) - len(part)
    return np.concatenate([whole.sum(axis=0, dtype=np.uint64), total.astype(np.uint64)]).astype(np.uint16)


def add_text(vector: np.ndarray, text: str) -> np.ndarray:
    """The fingerprint after further paragraphs came in, anywhere in the text."""
    return vector + text_vector(text)


def remove_text(vector: np.ndarray, text: str) -> np.ndarray:
    """The fingerprint after paragraphs were deleted."""
    return vector - text_vector(text)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common sentences, 0 to 1 (Dice); 1 for equal fingerprints."""
    if (a == b).all():
        return 1.0
    x, y = (v[IDENTITY_LANES:].astype(np.int16).astype(np.float64) for v in (a, b))
    size = float(x @ x + y @ y)
    return min(1.0, max(0.0, 2.0 * float(x @ y) / size)) if size else 0.0


def to_text(vector: np.ndarray) -> str:
    return vector.astype("<u2").tobytes().hex()


def _next_in_order(docs: DataFrame) -> DataFrame:
    """Documents in slices of descending doc_id, each followed by the next slice's first.

    Slice bounds are quantiles of the ids, a few for each shuffle partition; a row
    finds its slice among them by bisection. Texts are shuffled once. ``guest`` marks
    the copies of first documents.
    """
    spark = docs.sparkSession
    slices = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(doc_key().alias("doc"))
    cuts = ids.agg(F.percentile_approx("doc", [i / slices for i in range(1, slices)], 10 * slices)).first()[0]
    cuts = sorted(set(cuts or []), reverse=True)
    bounds = F.lit(np.array(cuts, np.int64)) if cuts else F.array().cast("array<long>")
    strides = F.array(*[F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))]).cast("array<int>")
    # How many bounds lie above the id: bounds fall, and one past their end is null.
    slice_of = F.aggregate(strides, F.lit(0), lambda at, stride: F.when(
        F.get(bounds, at + stride - 1) > F.col("doc"), at + stride).otherwise(at))
    firsts = sorted(ids.groupBy(slice_of.alias("slice")).agg(F.max("doc")).collect())
    # By slice: its first document, and the slice before it that takes a copy of that document.
    first, before = np.zeros(len(cuts) + 1, np.int64), np.zeros(len(cuts) + 1, np.int32)
    for i, (part, doc) in enumerate(firsts):
        first[part], before[part] = doc, firsts[i - 1][0]
    host = F.when(F.get(F.lit(first), slice_of) == F.col("doc"), F.get(F.lit(before), slice_of))
    rows = docs.select(doc_key().alias("doc"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = F.struct(slice_of.alias("slice"), F.lit(False).alias("guest"))
    guest = F.struct(host.alias("slice"), F.lit(True).alias("guest"))
    placed = rows.withColumn("at", F.explode(F.filter(F.array(own, guest), lambda x: x["slice"].isNotNull())))
    return (placed.select("at.slice", "at.guest", "doc", "doc_id", "text").repartition("slice")
            .sortWithinPartitions("slice", "guest", F.col("doc").desc(), text_tag()))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text, of an edited text and their likenesses.

    The edited text ends in the start of the next document: its last half
    (rounded down) is replaced by as many code points of the next text, or all
    of it. Next goes by descending doc_id, after the last comes the first; a
    null doc_id comes last, rows that repeat an id follow a hash of the text.

    Returns doc_id, n_chars, edited (the text), fingerprint,
    edited_fingerprint, near_edited and near_next. Null text is empty.
    """
    schema = ("doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the row before, whose next text is the one at hand
        for batch in batches:
            for block in text_blocks(batch, "text"):
                rows = []
                for part, guest, doc_id, text in zip(*(block.column(c).to_pylist()
                                                       for c in ("slice", "guest", "doc_id", "text"))):
                    vector = text_vector(text)
                    if last and last[0] == part and not last[1]:
                        _, _, old_id, old, old_vector = last
                        half = len(old) // 2
                        edited = old[:len(old) - half] + text[:half]
                        changed = text_vector(edited)
                        rows.append((old_id, len(old), edited, to_text(old_vector), to_text(changed),
                                     likeness(old_vector, changed), likeness(old_vector, vector)))
                    last = part, guest, doc_id, text, vector
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(v, f.type) for v, f in zip(zip(*rows), arrow)], schema=arrow)

    return _next_in_order(docs).mapInArrow(run, schema)
