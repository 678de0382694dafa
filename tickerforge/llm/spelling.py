"""Spelling variants: words of the corpus grouped under the frequent word that they are one slip away from.

Two words are near if one inserted, deleted or replaced character turns one
into the other. Such pairs are found by pivotal grams. Bigrams are ranked from
rare to frequent; the rarest three of a word are its prefix, and two disjoint
ones of these its pivots. One slip spares a pivot, and a spared pivot is in the
prefix of the other word, for one of the two words at least.

The other word's length differs by one at most, and the slip stands either
before a spared pivot or behind it. For each length and side that fixes where
the pivot stands in the other word. The letters on the far side are unchanged,
and so is half of those where the slip is. Both words list these letters as
keys, so plain joins find the pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tickerforge.llm.common import settle, text_blocks

# With A-Z lower-cased there are under 100 letters, so under 10,000 bigrams.
LETTER = "[a-z\u00C0-\u00FF]"
COUNTED_WORDS = 200_000
FREQUENT = 10  # a form is at least this many times as frequent as the word it stands for


def lower_case(text: bytes) -> str:
    """UTF-8 as a string with A-Z, and no other letters, lower-cased."""
    return text.lower().decode("utf-8", "replace")


def word_counts(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n``, its occurrences in all whole texts, for words of ``min_length`` letters and more.

    A word is a longest run of letters, A-Z lower-cased. Null texts have none.
    Each task adds up its words before they are shuffled.
    """
    schema = "word string, n long"
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))
    words = re.compile(f"{LETTER}{{{min_length},}}")

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()),
                                           pa.array(list(counts.values()), pa.int64())], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for block in text_blocks(batch, "text"):
                for text in block.column("text").to_pylist():
                    counts.update(words.findall(lower_case(text)))
                if len(counts) > COUNTED_WORDS:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    texts = docs.select(F.col("text").cast("binary").alias("text")).filter("text is not null")
    return texts.mapInArrow(run, schema).groupBy("word").agg(
        F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def pivots(grams: list[tuple[int, int]]) -> tuple[int, int]:
    """The places of two disjoint bigrams whose frequencies have the smallest sum.

    ``grams`` holds places, ascending, and frequencies. For each place the
    cheapest gram that ends before it is known from the places before.
    """
    cheapest: list[tuple[int, int]] = []  # up to each gram: frequency and place
    best = None
    for i, (place, weight) in enumerate(grams):
        j = i - 1
        while j >= 0 and grams[j][0] > place - 2:
            j -= 1
        if j >= 0:
            found = (cheapest[j][0] + weight, cheapest[j][1], place)
            best = min(best, found) if best else found
        cheapest.append(min(cheapest[-1], (weight, place)) if cheapest else (weight, place))
    return best[1:]


def gram_keys(word: str, often: dict[str, int]) -> tuple[list[int], list[int]]:
    """The keys under which ``word`` looks for near words, and those under which it is found.

    ``often`` holds the frequency of each bigram. A key is the other word's
    length and the letters that both words share if the slip is where the key supposes.
    """
    n = len(word)
    order = [(often[word[i:i + 2]], word[i:i + 2]) for i in range(n - 1)]
    last = sorted(order)[2]
    prefix = [i for i in range(n - 1) if order[i] <= last]
    first, second = pivots([(i, order[i][0]) for i in prefix])

    def behind(start: int, length: int) -> tuple[str, str]:
        """For a slip after ``start`` letters: in the second half of the rest, or in the first."""
        half = (start + length) // 2
        return f"{length}{word[:half]}", f"{length}{word[:start]}|{word[n - length + half:]}"

    def before(rest: int, length: int) -> tuple[str, str]:
        """For a slip before the last ``rest`` letters: in the first half of what precedes them, or in the second."""
        half = (length - rest) // 2
        return f"{length}>{word[n - length + half:]}", f"{length}{word[:half]}>{word[n - rest:]}"

    looks = {key for length in (n - 1, n, n + 1)
             for key in (*behind(first + 2, length), *before(n - second, length))}
    found = {key for i in prefix for key in (*behind(i + 2, n), *before(n - i, n))}
    return tuple([xxhash.xxh64_intdigest(k) - (1 << 63) for k in keys] for keys in (looks, found))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``other`` and ``other_n`` for each two near words, both ways round.

    ``words`` holds each ``word`` once, of at least four letters, with its ``n``.
    """
    grams = words.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))"))
                         .alias("gram")).groupBy("gram").agg(F.count("*").alias("n"))
    often = {r.gram: r.n for r in grams.collect()}  # bounded by the alphabet
    schema = "word string, n long, looks array<long>, found array<long>"
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [gram_keys(w, often) for w in batch.column(0).to_pylist()]
            looks, found = zip(*keys) if keys else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.string()), batch.column(1), pa.array(
                looks, arrow.field(2).type), pa.array(found, arrow.field(3).type)], schema=arrow)

    keyed = settle(words.select("word", "n").mapInArrow(run, schema))
    a = keyed.select("word", "n", F.explode("looks").alias("key"))
    b = keyed.select(F.col("word").alias("other"), F.col("n").alias("other_n"),
                     F.explode("found").alias("key"))
    pairs = a.join(b, "key").filter(F.levenshtein("word", "other", 1) == 1)
    both = F.array(F.struct("word", "n", "other", "other_n"),
                   F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"),
                            F.col("n").alias("other_n")))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*").distinct()


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that begins at it.

    ``forms`` holds ``word`` and ``form``. Each step doubles the distance looked
    ahead; counts grow tenfold along a chain, so five steps are always enough.
    """
    ahead = settle(forms.select("word", F.col("form").alias("root")))
    while True:
        further = ahead.select(F.col("word").alias("at"), F.col("root").alias("next"))
        joined = settle(ahead.join(further, F.col("root") == F.col("at"), "left"))
        ahead = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.filter("next is not null").isEmpty():
            return ahead


def spelling_groups(docs: DataFrame) -> DataFrame:
    """Each word of the corpus with the usual spelling it belongs to: word, form, root, n, n_near and form_n.

    Words have seven letters or more and occur twice or more. ``form`` is the
    most frequent near word (of equals, the first in order), if it occurs ten
    times as often; ``root`` is where following the forms ends, the word itself
    if it has none. ``n_near`` counts the near words.
    """
    words = settle(word_counts(docs))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = settle(near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best")).select(
        "word", "n_near", *[F.when(-F.col("best.less") >= FREQUENT * F.col("n"), c).alias(name)
                            for c, name in ((F.col("best.other"), "form"), (-F.col("best.less"), "form_n"))]))
    ends = roots(near.filter("form is not null"))
    return words.join(near, "word", "left").join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
