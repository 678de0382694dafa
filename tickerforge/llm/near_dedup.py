"""SimHash near-dedup: BK-trees link fingerprints within a few bits, and links join groups.

Fingerprints are sharded so that any two within the radius meet in a shard:
64 bits are cut into ``radius + shared`` blocks, and two fingerprints that
differ in ``radius`` bits agree on ``shared`` whole blocks at least. The more
fingerprints, the more blocks must agree, and a shard that is still too large is
divided once more, so the work of a search does not grow with the corpus. Each
shard holds BK-trees, in which a node's children are keyed by their distance to it,
and a search follows only the edges within the radius.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tickerforge.llm.common import doc_key, match_documents, measure_texts, settle, text_tag

BITS = 64
SEARCH_ROWS = 50_000
FIRST_SEARCHES = 256
AVERAGE_ROWS = 64  # fingerprints in an average shard, at most
SHARD_ROWS = 4096  # and in the largest


def simhash(raw: bytes, words: int) -> int:
    """A bit is 1 if it is set in over half of the shingles' hashes; 0 for a text without words.

    Shingles are ``words`` successive words (all of a shorter text), A-Z
    lower-cased, joined by spaces, repeats included; their hash is XXH64 with seed 42.
    """
    terms = raw.lower().split()
    if not terms:
        return 0
    words = min(words, len(terms))
    shingles = map(b" ".join, zip(*(terms[i:] for i in range(words))))
    ones, n = np.zeros(BITS, np.int64), 0
    while part := [xxhash.xxh64_intdigest(s, 42) for s in itertools.islice(shingles, 8192)]:
        bits = np.unpackbits(np.array(part, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
        n += len(part)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, doc, tag and the 64-bit fingerprint (signed) of each whole text."""
    keep = [F.col("doc_id").cast("long").alias("doc_id"), doc_key().alias("doc"), text_tag().alias("tag")]
    return measure_texts(docs, keep, "fingerprint long",
                         lambda: lambda texts: ((simhash(t, words),) for t in texts))


def components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of ``n`` nodes reaches over the links a-b."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        if (label == before).all():
            return label


class Trees:
    """BK-trees over many groups of distinct fingerprints, one tree for each group."""

    def __init__(self, prints: np.ndarray, group: np.ndarray):
        self.prints = prints
        n = len(prints)
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        self.root = np.repeat(starts, np.diff(np.append(starts, n)))
        waiting = np.flatnonzero(self.root != np.arange(n))
        at = self.root[waiting]
        self.levels, self.near = [], []
        while waiting.size:
            apart = self.distance(waiting, at)
            self.near.append((waiting, at, apart))
            slot = at * (BITS + 1) + apart
            slots, first = np.unique(slot, return_index=True)
            self.levels.append((slots, waiting[first]))
            child = waiting[first][np.searchsorted(slots, slot)]
            deeper = child != waiting
            waiting, at = waiting[deeper], child[deeper]
        slots = np.concatenate([s for s, _ in self.levels] or [np.zeros(0, np.int64)])
        nodes = np.concatenate([c for _, c in self.levels] or [np.zeros(0, np.int64)])
        order = np.argsort(slots)
        self.slots, self.nodes = slots[order], nodes[order]

    def distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.prints[a] ^ self.prints[b]).astype(np.int64)

    def groups(self, radius: int) -> np.ndarray:
        """For each fingerprint the first one that it reaches by links within ``radius``.

        Links found while the trees grew come first. A link between two
        components has an end outside the largest one, so only fingerprints
        out there search, and they skip subtrees that lie wholly in their own
        component. What the first few find leaves less to do for the rest.
        """
        n = len(self.prints)
        grown = [(a[d <= radius], b[d <= radius]) for a, b, d in self.near]
        label = components(n, *(np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*grown))) \
            if grown else np.arange(n)
        done = np.zeros(n, bool)
        at_once = FIRST_SEARCHES
        while True:
            score = np.bincount(label, minlength=n)[label] * n + label
            largest = np.zeros(n, np.int64)
            np.maximum.at(largest, self.root, score)
            who = np.flatnonzero(~done & (score != largest[self.root]))[:at_once]
            if not who.size:
                return label
            done[who] = True
            label = components(n, *self._search(who, label, radius))
            at_once = min(2 * at_once, SEARCH_ROWS)

    def _search(self, who: np.ndarray, label: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Links from ``who``, and each fingerprint's link to the first of its component."""
        low, high = label.copy(), label.copy()
        for slots, nodes in reversed(self.levels):
            np.minimum.at(low, slots // (BITS + 1), low[nodes])
            np.maximum.at(high, slots // (BITS + 1), high[nodes])
        found = [(np.arange(len(label)), label)]
        at = self.root[who]
        while who.size:
            other = (low[at] != label[who]) | (high[at] != label[who])
            who, at = who[other], at[other]
            apart = self.distance(who, at)
            found.append((who[apart <= radius], at[apart <= radius]))
            slot = at * (BITS + 1)
            begin = np.searchsorted(self.slots, slot + np.maximum(apart - radius, 0))
            count = np.searchsorted(self.slots, slot + np.minimum(apart + radius, BITS), "right") - begin
            who = np.repeat(who, count)
            at = self.nodes[np.arange(len(who)) + np.repeat(begin - np.cumsum(count) + count, count)]
        a, b = (np.concatenate(x) for x in zip(*found))
        return a, b


def _runs(free: list[int], n: int) -> list[int]:
    """Masks of ``n`` runs of about equal length that the bits ``free`` fall into."""
    cuts = [round(i * len(free) / n) for i in range(n + 1)]
    return [sum(1 << bit for bit in free[a:b]) for a, b in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _finer(mask: int, radius: int) -> list[int]:
    """Masks with one more run each: who agrees on ``mask`` and differs in ``radius`` bits agrees on one of them."""
    free = [bit for bit in range(BITS) if not mask >> bit & 1]
    return [mask | run for run in _runs(free, radius + 1)] if len(free) > radius else []


def shard_masks(count: int, radius: int) -> list[int]:
    """Masks for ``count`` fingerprints, so that an average shard stays small however many there are."""
    shared = next(s for s in range(1, BITS) if count <= AVERAGE_ROWS << BITS * s // (radius + s))
    return [sum(chosen) for chosen in itertools.combinations(_runs(list(range(BITS)), radius + shared), shared)]


def shards(prints: DataFrame, radius: int, most: int | None = None) -> DataFrame:
    """``mask``, ``bits`` and ``fingerprint``: any two within ``radius`` share a ``mask`` and its ``bits``.

    Shards of more than ``most`` fingerprints, where many texts look alike,
    are divided on further bits until none is left.
    """
    most = most or SHARD_ROWS
    masks = shard_masks(prints.count(), radius)
    rows = prints.select("fingerprint", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    done = None
    while True:
        keyed = rows.select("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits"), "fingerprint")
        finer = {m: _finer(m, radius) for m in masks}
        large = settle(keyed.groupBy("mask", "bits").agg(F.count("*").alias("n")).filter(F.col("n") > most).select(
            "mask", "bits"))
        split = {r.mask % (1 << BITS) for r in large.select("mask").distinct().collect()}  # one for each mask at most
        masks = sorted({m for mask in split for m in finer[mask]})
        if not masks:
            return keyed if done is None else done.union(keyed)
        fit = keyed.join(large, ["mask", "bits"], "left_anti")
        done = fit if done is None else done.union(fit)
        children = F.create_map(*[x for m in split for x in (
            F.lit(_signed(m)), F.array(*[F.lit(_signed(c)) for c in finer[m]]))])
        rows = keyed.join(large, ["mask", "bits"], "left_semi").select(
            "fingerprint", F.explode(F.element_at(children, F.col("mask"))).alias("mask"))


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links a > b that join all fingerprints within ``radius`` bits, directly or through others.

    ``prints`` holds each fingerprint once. A group of n linked fingerprints
    in a shard yields n - 1 links, never all pairs.
    """
    sharded = shards(prints, radius).repartition("mask", "bits").sortWithinPartitions("mask", "bits", "fingerprint")
    schema = "a long, b long"
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def search(rows: np.ndarray) -> pa.RecordBatch:
        key = np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))
        group = np.cumsum(key)
        several = np.bincount(group)[group] > 1
        own, group = rows[2, several], group[several]
        if not own.size:
            return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 2, schema=arrow)
        label = Trees(own.view(np.uint64), group).groups(radius)
        linked = np.flatnonzero(label != np.arange(len(label)))
        # Sorted within the group, so the first of a component is its smallest.
        return pa.RecordBatch.from_arrays([pa.array(own[linked]), pa.array(own[label[linked]])], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        waiting = 0
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            if not rows.shape[1]:
                continue
            held.append(rows)
            waiting += rows.shape[1]
            if waiting >= SEARCH_ROWS:
                whole = np.concatenate(held, axis=1)
                last = np.flatnonzero((whole[:2] != whole[:2, -1:]).any(axis=0))
                cut = last[-1] + 1 if last.size else 0  # the last shard may go on
                if cut:
                    yield search(np.ascontiguousarray(whole[:, :cut]))
                held = [whole[:, cut:]]
                waiting = 0
        if held:
            yield search(np.concatenate(held, axis=1))

    return sharded.mapInArrow(run, schema)


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for each node of links a > b but the roots.

    Alternates large-star and small-star steps, each a grouped minimum and a
    join, until the links are stars around their roots.
    """
    edges = settle(links.distinct())
    state = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = seen
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            edges.select(F.col("b"), F.col("a")))
        lowest = both.groupBy("node").agg(F.min("other").alias("low"))
        large = (edges.join(lowest, F.col("b") == F.col("node"))
                 .select("a", F.least("b", "low").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(least, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(least.select("a", F.col("low").alias("b"))))
        edges = settle(small.distinct())


def near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """doc_id, doc, tag, fingerprint, component_id and keeper of each document.

    Texts link where their fingerprints differ in ``radius`` bits or fewer.
    ``component_id`` is the smallest doc_id reachable over links, null if no
    member has one. ``keeper`` marks the row that stands for its component:
    that of the smallest id, then text hash; exact repeats of a row share the mark.
    """
    marked = settle(fingerprints(docs, words))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc", "tag"))
    prints = settle(marked.groupBy("fingerprint").agg(first.alias("first")))
    stars = connected(near_links(prints.select("fingerprint"), radius))
    rooted = (prints.join(stars, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    heads = rooted.groupBy("root").agg(F.min("first").alias("head"))
    named = settle(rooted.join(heads, "root").select("fingerprint", "head"))
    return marked.join(named, "fingerprint").select(
        "doc_id", "doc", "tag", "fingerprint",
        F.when(~F.col("head.unknown"), F.col("head.doc")).alias("component_id"),
        ((F.col("doc") == F.col("head.doc")) & (F.col("tag") == F.col("head.tag"))).alias("keeper"))


def one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``docs`` with one document for each component of :func:`near_duplicates`."""
    kept, _ = match_documents(docs, groups.filter("keeper").select("doc", "tag").distinct())
    return kept.dropDuplicates(kept.columns[:2]).select(*docs.columns)  # the keys: rows may repeat
