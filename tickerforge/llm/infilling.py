"""Fill-in-the-middle: documents rearranged so that a model learns to write what stands between two parts.

A document is a piece table: descriptors (buffer, start, stop) over buffers
that never change, its text and the sentinels. Cutting splits a descriptor, an
arrangement orders descriptors, and hashes read the buffers through them, so a
text is copied once, when the result is written.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tickerforge.llm.common import text_blocks

PREFIX, SUFFIX, MIDDLE = SENTINELS = (b"<P>", b"<S>", b"<M>")
# The order of the parts in each arrangement; each part follows its sentinel, but the text itself is
# always prefix, middle, suffix.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
READING = (PREFIX, MIDDLE, SUFFIX)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class PieceTable:
    """A text made of descriptors over immutable buffers."""

    def __init__(self, pieces: Sequence[tuple[bytes, int, int]]):
        self.pieces = list(pieces)

    @classmethod
    def of(cls, text: bytes) -> PieceTable:
        return cls([(text, 0, len(text))])

    def cut(self, *places: int) -> list[PieceTable]:
        """The parts between ascending ``places`` (bytes from the start)."""
        parts, pieces, at = [], [], 0
        waiting = list(places)
        for buffer, start, stop in self.pieces:
            while waiting and waiting[0] <= at + stop - start:
                split = start + waiting.pop(0) - at
                parts.append(PieceTable([*pieces, (buffer, start, split)]))
                pieces, at, start = [], at + split - start, split
            pieces.append((buffer, start, stop))
            at += stop - start
        return [*parts, PieceTable(pieces)]

    @classmethod
    def joined(cls, parts: Sequence[PieceTable]) -> PieceTable:
        return cls([piece for part in parts for piece in part.pieces])

    def views(self) -> Iterator[memoryview]:
        return (memoryview(buffer)[start:stop] for buffer, start, stop in self.pieces)

    def text(self) -> bytes:
        return b"".join(self.views())

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for view in self.views():
            digest.update(view)
        return digest.hexdigest()


def unit_ends(text: bytes) -> np.ndarray:
    """Where each word ends, in bytes. A word takes the white space before it along; white space at the end is one more."""
    space = SPACE[np.frombuffer(text, np.uint8)]
    return np.append(np.flatnonzero(~space[:-1] & space[1:]) + 1, len(text)) if text else np.zeros(0, np.int64)


def code_points(text: memoryview | bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def arranged(text: bytes, form: str, first: int, second: int) -> PieceTable:
    """``text`` cut at two places, each part behind its sentinel, in the order of ``form``."""
    part = dict(zip(READING, PieceTable.of(text).cut(first, second)))
    return PieceTable.joined([x for name in ORDERS[form] for x in (PieceTable.of(name), part[name])])


def restored(output: bytes, form: str) -> PieceTable:
    """The text before it was arranged, read from the output alone.

    The text held no sentinel, and none can arise where a part meets one.
    """
    if form not in ORDERS:
        return PieceTable.of(output)
    places = [output.index(name) for name in ORDERS[form]]
    parts = PieceTable.of(output).cut(*[p for at in places for p in (at, at + len(PREFIX))])
    part = dict(zip(ORDERS[form], parts[2::2]))
    return PieceTable.joined([part[name] for name in READING])


def choices(doc_id: int | None, seed: int) -> tuple[int, ...]:
    """Four numbers that hang on the document's id and the seed alone, so reruns agree."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4))


def fill_in_middle(docs: DataFrame, keep: Sequence[Column | str] = (), percent: int = 50, suffix_first: int = 80,
                   seed: int = 42) -> DataFrame:
    """Each whole text with its middle moved to the end, for ``percent`` in a hundred documents.

    Returns doc_id, the columns ``keep`` of ``docs``, n (words, see
    :func:`unit_ends`), form, prefix_chars, middle_chars, output, and the
    SHA-256 of the output and of the text restored from it. Of the documents
    that change, ``suffix_first`` in a hundred begin with the suffix (``spm``),
    the others with the prefix (``psm``). Texts that are null, empty or hold a
    sentinel stay as they are (``plain``, no lengths). Both cuts lie between
    words; any part may be empty. Rows that repeat a document give equal rows.
    """
    frame = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *keep,
                        F.coalesce("text", F.lit("")).cast("binary").alias("output"))
    added = T.StructType.fromDDL("n long, form string, prefix_chars long, middle_chars long, output string, "
                                 "output_sha256 string, restored_sha256 string")
    schema = T.StructType(frame.schema.fields[:-1] + added.fields)
    arrow = to_arrow_schema(schema)
    kept = len(frame.columns) - 1

    def rearrange(doc_id: int | None, text: bytes) -> tuple:
        ends = unit_ends(text)
        one, two, share, order = choices(doc_id, seed)
        if not text or share % 100 >= percent or any(s in text for s in SENTINELS):
            digest = PieceTable.of(text).sha256()
            return len(ends), "plain", None, None, text, digest, digest
        places = np.append(0, ends)
        first, second = sorted(int(places[x % (len(ends) + 1)]) for x in (one, two))
        form = "spm" if order % 100 < suffix_first else "psm"
        table = arranged(text, form, first, second)
        output = table.text()
        return (len(ends), form, code_points(text[:first]), code_points(text[first:second]), output,
                table.sha256(), restored(output, form).sha256())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "output"):
                rows = map(rearrange, block.column(0).to_pylist(), block.column(kept).to_pylist())
                values = [pa.array(v, pa.binary() if f.name == "output" else f.type).cast(f.type)
                          for v, f in zip(zip(*rows), list(arrow)[kept:])]
                yield pa.RecordBatch.from_arrays(
                    [block.column(i).cast(arrow.field(i).type) for i in range(kept)] + values, schema=arrow)

    return frame.mapInArrow(run, schema)
