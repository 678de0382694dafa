"""Best-fit packing of tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tickerforge.llm.common import text_blocks

CACHED_WORDS = 500_000
# What makes the case of a text matter to the library: special tokens, and marks that some letters are composed with in
# one case only. These lie in U+0300 to U+037F, whose first bytes are the last two here.
CASED = (b"<|", b"\xcc", b"\xcd")
MARK = "\u2022".encode()  # a bullet: one token by itself


class OpenBins:
    """A fixed number of open bins, kept in a bitset by their free space.

    A piece goes to the bin that it fills best. Where no open bin has room it
    opens a new one; if that is one too many, the fullest bin closes, which may be the new one.
    """

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.free = 0  # bit n: some open bin has n places left
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.open = self.made = 0

    def _take(self, room: int) -> int:
        number = self.bins[room].pop()
        if not self.bins[room]:
            self.free ^= 1 << room
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The bin's number and the piece's offset in it."""
        fits = self.free >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            number = self._take(room)
        else:
            room, number = self.capacity, self.made
            self.made += 1
        left = room - length
        if left:
            self.bins[left].append(number)
            self.free |= 1 << left
            self.open += 1
            if self.open > self.most:
                self._take((self.free & -self.free).bit_length() - 1)
        return number, self.capacity - room


class WordTokens:
    """Token ids of texts by a tokenizer that never joins across white space.

    Each distinct word is tokenised once by the library and then kept, as
    little-endian unsigned 32-bit ids. Once ``CACHED_WORDS`` are known, a new
    memory starts, and the last one stays beside it: words in use move over, the others go with the next change.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        (self.mark,) = self._ids(MARK).tolist()
        self.caseless = (self._ids(b"Case") == self._ids(b"case")).all()

    def _ids(self, text: bytes) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast([text.decode("utf-8", "replace")], add_special_tokens=False)
        return np.array(found[0].ids, "<u4")

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        texts = [t.lower() if self.caseless and not any(c in t for c in CASED) else t for t in texts]
        words = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).view(pa.string()))
        coded = words.values.dictionary_encode()
        distinct = coded.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        self._learn(distinct)
        ids = pa.array(map(self.known.__getitem__, distinct), pa.large_binary()).take(coded.indices)
        # The ids of all words lie one after another, so a text's are one slice of them.
        _, ends, data = ids.buffers()
        at = np.frombuffer(ends, np.int64)[words.offsets.to_numpy()].tolist()
        raw = memoryview(data)
        return [bytes(raw[a:b]) for a, b in zip(at, at[1:])]

    def _learn(self, words: list[bytes]) -> None:
        """Have the ids of all these distinct words in ``known``."""
        if len(self.known) > CACHED_WORDS:
            self.older, self.known = self.known, {}
        absent = list(filterfalse(self.known.__contains__, words))
        self.known.update((w, self.older[w]) for w in absent if w in self.older)
        new = list(filterfalse(self.older.__contains__, absent))
        alone = [w for w in new if MARK in w]
        self.known.update((w, self._ids(w).tobytes()) for w in alone)
        together = [w for w in new if MARK not in w]
        if together:
            # One call for all new words, with a mark between them whose id no other word yields.
            ids = self._ids((b" " + MARK + b" ").join(together))
            ends = np.append(np.flatnonzero(ids == self.mark), len(ids))
            starts = np.append(0, ends[:-1] + 1)
            raw = ids.tobytes()
            self.known.update((w, raw[4 * a:4 * b]) for w, a, b in zip(together, starts.tolist(), ends.tolist()))


@lru_cache(maxsize=2)
def word_tokens(definition: str) -> WordTokens:
    """One for each Python worker, which keeps its words from task to task."""
    return WordTokens(definition)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, open_bins: int = 4096,
                   end_id: int = 0) -> DataFrame:
    """Token pieces of all documents and their places in sequences of ``capacity`` tokens.

    Each document is its text's tokens and ``end_id``; only one longer than a
    sequence is cut, and only its last piece may be shorter. The tokenizer
    must split at white space, as those with word-end marks do.

    Every task packs the documents it reads, with ``open_bins`` open
    sequences, so nothing is shuffled; it takes the pieces of a block of texts
    longest first. Returns doc_id, piece, start, length, ids (little-endian
    unsigned 32-bit), sequence_id and offset. Null text is empty: one end_id.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    schema = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))
    end, width = end_id.to_bytes(4, "little"), 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokens(definition)
        bins = OpenBins(capacity, open_bins)
        first = TaskContext.get().partitionId() << 36
        for batch in batches:
            for block in text_blocks(batch, "text"):
                pieces = []
                for doc_id, ids in zip(block.column("doc_id").to_pylist(), encode(block.column("text").to_pylist())):
                    ids += end
                    pieces += [(doc_id, i, at // 4, ids[at:at + width])
                               for i, at in enumerate(range(0, len(ids), width))]
                pieces.sort(key=lambda p: -len(p[3]))
                rows = []
                for doc_id, i, start, ids in pieces:
                    number, offset = bins.place(len(ids) // 4)
                    rows.append((doc_id, i, start, len(ids) // 4, ids, first + number, offset))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, f.type) for v, f in zip(zip(*rows), arrow)], schema=arrow)

    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    return docs.select(F.col("doc_id").cast("long"), text).mapInArrow(run, schema)
