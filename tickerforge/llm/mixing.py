"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order. A document's
virtual finish time is the number of its source's words up to and including
it, divided by the source's target. All documents are sorted by finish time,
and the mix takes them from the start until its budget is spent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerforge.llm.common import doc_key, match_documents, running_total, settle, text_tag

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``sources`` (source, source_size) with ``target`` and ``before``.

    Sources in code-point order, null last, weigh ``weights`` in turn and
    divide ``share`` times all words among them. No target exceeds ``most``
    times its source's size: what is over goes to the others by weight, which
    ends in one level, the words for each unit of weight, with
    target = least(cap, level * weight). ``before`` is the size of all earlier
    sources. The table has one row for each source, so its windows are small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    so_far = by_name.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    table = sources.select(
        "source", "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
        (F.sum("source_size").over(so_far) - F.col("source_size")).alias("before"),
        (F.col("source_size") * F.lit(float(most))).alias("cap"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    later = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (budget - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    levelled = table.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return levelled.select("source", "source_size", "before",
                           F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def mixing_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                most: int = 2) -> DataFrame:
    """How often the mix takes each document: 0 to ``most`` times.

    Returns doc, tag (keys of ``common.doc_key`` and ``common.text_tag``),
    source, size (words, 0 for null text), rows, source_size, target and
    copies. Rows that repeat id, text and source are one entry, taken alike;
    ``rows`` says how many there are. Documents without words are never taken.
    A source's queue runs ``most`` times through its documents, in the same
    order each time, which a hash of the ids decides, so reruns agree.
    """
    sizes = docs.select(doc_key().alias("doc"), text_tag().alias("tag"), F.col("source").cast("string"),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    entries = (sizes.groupBy("doc", "tag", "source", "size").agg(F.count("*").alias("rows"))
               .withColumn("weighed", F.col("size") * F.col("rows"))
               .withColumn("turn", F.xxhash64(F.lit("mix"), "doc", "tag")))
    queued = running_total(entries, [F.col("source").asc_nulls_last(), F.col("turn"), F.col("doc"), F.col("tag")],
                           "weighed", "upto")
    targets = source_targets(queued.groupBy("source").agg(F.sum("weighed").alias("source_size")),
                             weights, share, most)
    named = targets.withColumnRenamed("source", "name")
    timed = settle(
        queued.join(named, F.col("source").eqNullSafe(F.col("name")))
        .select("doc", "tag", "source", "size", "rows", "weighed", "turn", "source_size", "target",
                (F.col("upto") - F.col("before")).alias("upto")))
    position = F.struct("finish", "turn", "doc", "tag")

    def finish(lap):
        return (F.col("upto") + F.lit(lap) * F.col("source_size")) / F.col("target")

    queue = (timed.filter("weighed > 0 and target > 0")
             .withColumn("finish", F.explode(F.array(*[finish(lap) for lap in range(most)])))
             .select("finish", "turn", "doc", "tag", "weighed"))
    spent = running_total(queue, [F.col(c) for c in ("finish", "turn", "doc", "tag")], "weighed", "spent")
    budget = timed.agg(F.sum("weighed")).first()[0] or 0
    last = spent.filter(F.col("spent") <= budget * share).agg(F.max(position)).first()[0]
    copies = F.lit(0)
    if last is not None:
        end = F.struct(F.lit(last["finish"]), *[F.lit(last[c]).cast("long") for c in ("turn", "doc", "tag")])
        for lap in range(most):
            reached = F.struct(finish(lap), F.col("turn"), F.col("doc"), F.col("tag")) <= end
            copies = copies + F.when((F.col("weighed") > 0) & (F.col("target") > 0) & reached, 1).otherwise(0)
    return timed.select("doc", "tag", "source", "size", "rows", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` as the plan mixes them: each row as many times as it is taken."""
    mixed, taken = match_documents(docs, plan.filter("copies > 0").select("doc", "tag", "source", "copies"))
    return (mixed.filter(F.col("source").cast("string").eqNullSafe(F.col(taken)["source"]))
            .withColumn(taken, F.explode(F.sequence(F.lit(1), F.col(taken)["copies"])))
            .select(*docs.columns))
