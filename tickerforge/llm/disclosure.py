"""PII: find personal data, and the terms that give it away.

Values with a known form (mail and IP addresses, payment cards, phone
numbers) are the protected entities. The corpus then tells which terms reveal
one: a term that is written in texts with an entity, and in few without it,
discloses the entity wherever it stands. Such terms are masked too. Everything here is SQL expressions and joins.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerforge.llm.common import doc_key, match_documents, settle, text_tag

MAIL = "A-Za-z0-9._%+-"
# Possessive and anchored at the start of a run of such characters, or where
# the match before ended: the same matches, in linear time on any text.
KINDS = {
    "email": rf"(?:(?<![{MAIL}])|\G)[{MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
NAMELIKE = r"^[\p{Lu}\p{Lt}\p{N}]"
LETTER = r"\p{L}\p{M}\p{N}"  # what terms are made of: names, and numbers of customers or staff


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right is doubled."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(each, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    parts = F.transform(F.split(value, r"\."), lambda p: F.ltrim(p, F.lit("0")))
    return (F.when(kind == "ip", F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255"))))
            .when(kind == "card", F.length(digits).between(16, 19) & _luhn(digits))
            .when(kind == "phone", F.length(digits).between(8, 15))
            .otherwise(True))


def _places(hits: DataFrame) -> DataFrame:
    """One row for each match: doc, tag, kind, value, start and end.

    ``hits`` has doc, tag, kind, text and pattern for texts with a match. The
    text is cut at its matches; lengths up to a match add up to its start.
    """
    cut = (hits.select("doc", "tag", "kind", F.regexp_extract_all("text", F.col("pattern"), F.lit(0)).alias("value"),
                       F.transform(F.split("text", F.col("pattern"), -1), F.length).alias("gap"))
           .select("doc", "tag", "kind", F.posexplode(F.arrays_zip("value", "gap")).alias("n", "at"))
           .filter("at.value is not null")
           # Rows that repeat a document say the same.
           .select("doc", "tag", "kind", "n", "at.value", "at.gap").distinct())
    upto = Window.partitionBy("doc", "tag", "kind").orderBy("n")
    return (cut.withColumn("end", F.sum(F.col("gap") + F.length("value")).over(upto))
            .withColumn("start", F.col("end") - F.length("value")).drop("n", "gap"))


def entities(docs: DataFrame) -> DataFrame:
    """Personal data of known form: doc, tag, kind, value, start, end (code points, end exclusive).

    Matches of a kind are leftmost and do not overlap; those that fail their
    check (IP parts up to 255; 16 to 19 digits and a right Luhn sum; 8 to 15
    digits) are dropped.
    """
    found = F.filter(F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(p).alias("pattern"),
                                        F.col("text").rlike(p).alias("any")) for k, p in KINDS.items()]),
                     lambda x: x["any"])
    hits = (docs.select(doc_key().alias("doc"), text_tag().alias("tag"), "text")
            .withColumn("hit", F.explode(found)).select("doc", "tag", "text", "hit.kind", "hit.pattern"))
    return _places(hits).filter(_valid(F.col("kind"), F.col("value")))


def _terms(text: Column) -> Column:
    """One row for each different term of a text."""
    return F.explode(F.array_distinct(F.split(text, f"[^{LETTER}]+")))


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read again: its real size then decides how it is joined."""
    spark = df.sparkSession
    settle(spark.range(0))  # names the shared folder where none is set
    path = f"{spark.sparkContext.getCheckpointDir()}/terms-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _among(docs: DataFrame, tags: DataFrame) -> DataFrame:
    """``docs`` whose text is one of ``tags``, told by a small table so that other texts are not shuffled."""
    return docs.withColumn("tag", text_tag()).join(_stored(tags.select("tag").distinct()), "tag", "leftsemi")


def _shared_texts(terms: DataFrame, holding: DataFrame, min_share: float, least: float) -> DataFrame:
    """term_set, documents, entity_set, seen and ``together``, the texts both are in, where these can be enough.

    ``terms`` and ``holding`` list the texts (tag) of each set of terms and of
    entities. A term that needs two texts or more is not looked up in the one
    with the most entities: whatever it reveals is beside it elsewhere, too. So
    a digest of many letters does not pair all their terms with all their addresses.
    """
    several = min_share * (F.col("documents") + 1) - least > 1
    load = holding.groupBy("tag").agg(F.count("*").alias("load"))
    fullest = terms.filter(several).join(load, "tag").groupBy("term_set", "documents").agg(
        F.max(F.struct("load", "tag"))["tag"].alias("fullest"))
    looked_up = terms.join(fullest, ["term_set", "documents"], "left").filter("fullest IS NULL OR tag <> fullest")
    counted = (looked_up.join(holding, "tag").filter(F.col("seen") + least >= min_share * (F.col("documents") + 1))
               .groupBy("term_set", "documents", "entity_set", "seen", "fullest").agg(F.count("*").alias("beside")))
    there = holding.select(F.col("tag").alias("fullest"), "entity_set", "seen", F.lit(1).alias("more"))
    return counted.join(there, ["fullest", "entity_set", "seen"], "left").select(
        "term_set", "documents", "entity_set", "seen", (F.col("beside") + F.coalesce("more", F.lit(0))).alias("together"))


def disclosing_terms(docs: DataFrame, found: DataFrame, min_share: float = 0.5,
                     min_bits: float = 4.0) -> tuple[DataFrame, DataFrame]:
    """Terms that reveal an entity, and the texts that hold them (tag, term, action).

    A term counts wherever it stands in a text with the entity, but for the
    entity itself. ``share`` is the part of the texts with the term that have
    the entity, smoothed by one more text that has it as often as the corpus
    does, so that few witnesses weigh less than many. ``bits`` says how much
    likelier the entity is there than in the corpus. A term found in one text
    only has a single witness, which says as much of any rare word, so it must
    also be written like a name or number. From ``min_share`` and
    ``min_bits`` on the term discloses: it is removed where ``share`` is nine
    in ten, else generalised. Copies of a text count once.
    """
    value = F.when(F.col("kind").isin("card", "phone"), F.regexp_replace("value", "[^0-9]", "")).otherwise(
        F.lower("value"))
    places = _stored(found.select("tag", F.concat_ws(":", "kind", value).alias("entity")).distinct())
    hidden = found.select("doc", "tag", F.lit("").alias("kind"), "start", "end", F.lit("generalise").alias("action"))
    near = _stored(_masked(_among(docs.select("doc_id", "text"), places), hidden, "inner")
                   .select("tag", _terms(F.col("text")).alias("written")).filter(F.length("written") > 1)
                   .groupBy("tag", F.lower("written").alias("term")).agg(
                       F.max(F.col("written").rlike(NAMELIKE)).alias("namelike")))

    # Both sides are counted before they are joined: a common word is one row here, not one for each document.
    # `least` is the largest `usual` that min_bits allows, so a term left out here discloses nothing.
    least = 2.0 ** -min_bits
    tags = docs.select(text_tag().alias("tag"))
    copies = _stored(tags.groupBy("tag").agg(F.count("*").alias("copies")).filter("copies > 1"))
    written = (docs.select(text_tag().alias("tag"), "text").join(copies, "tag", "left")
               .select((1 / F.coalesce("copies", F.lit(1))).alias("part"), _terms(F.lower("text")).alias("term"))
               .groupBy("term").agg(F.round(F.sum("part")).cast("long").alias("documents")))
    beside = near.groupBy("term").agg(F.count("*").alias("shown"), F.bit_xor("tag").alias("term_set"),
                                      F.max("namelike").alias("namelike"))
    judged = _stored(beside.join(written, "term").filter(
        (F.col("shown") + least >= min_share * (F.col("documents") + 1)) & (F.col("namelike") | (F.col("documents") > 1))))

    # Terms of the very same texts are judged as one, and so are entities: a long list of
    # addresses and names that are written nowhere else is one pair, not one for each two.
    terms = near.join(judged, "term").select("tag", "term_set", "documents").distinct()
    seen = places.groupBy("entity").agg(F.count("*").alias("seen"), F.bit_xor("tag").alias("entity_set"))
    holding = places.join(seen, "entity").select("tag", "entity_set", "seen").distinct()
    usual = F.col("seen") / F.lit(tags.distinct().count())
    share = (F.col("together") + usual) / (F.col("documents") + 1)
    best = (_shared_texts(terms, holding, min_share, least)
            .select("term_set", "documents", share.alias("share"), F.log2(share / usual).alias("bits"))
            .filter((F.col("share") >= min_share) & (F.col("bits") >= min_bits))
            .groupBy("term_set", "documents").agg(F.max("share").alias("share")))
    action = F.when(F.col("share") >= 0.9, "remove").otherwise("generalise")
    terms = _stored(judged.join(best, ["term_set", "documents"]).select(
        "term", "shown", "documents", "share", action.alias("action")))
    # Only terms that are also written elsewhere are looked up in all texts.
    elsewhere = docs.select(text_tag().alias("tag"), _terms(F.lower("text")).alias("term")).join(
        _stored(terms.filter("documents > shown").select("term", "action")), "term")
    holders = near.join(terms, "term").select("tag", "term", "action").union(
        elsewhere.select("tag", "term", "action")).distinct()
    return terms, holders


def private_spans(docs: DataFrame) -> DataFrame:
    """All spans to mask: doc, tag, kind, start, end and action.

    Kinds are those of ``KINDS`` (always generalised) and ``term``.
    """
    found = _stored(entities(docs))
    _, holders = disclosing_terms(docs, found)
    # Terms are grouped by their first letters, so that few are tried at each word of a long text.
    heads = holders.groupBy("tag", "action", F.left("term", F.lit(2)).alias("head")).agg(
        F.array_join(F.collect_set(F.expr("substring(term, 3)")), "|").alias("rest"))
    terms = F.array_join(F.collect_list(F.concat("head", F.lit("(?:"), "rest", F.lit(")"))), "|")
    listed = _stored(heads.groupBy("tag", "action").agg(F.concat(
        F.lit(f"(?iu)(?<![{LETTER}])(?:"), terms, F.lit(f")(?![{LETTER}])")).alias("pattern")))
    written = _places(_among(docs.select(doc_key().alias("doc"), "text"), listed).join(listed, "tag")
                      .withColumnRenamed("action", "kind"))
    return found.select("doc", "tag", "kind", "start", "end", F.lit("generalise").alias("action")).union(
        written.select("doc", "tag", F.lit(TERM), "start", "end", "kind"))


def _masked(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """``docs`` without the text of ``spans``; an inner join keeps only documents that have some."""
    masks = spans.groupBy("doc", "tag").agg(F.array_sort(F.collect_set(F.struct(
        "start", (-F.col("end")).alias("back"), "kind", "action"))).alias("spans"))
    matched, row = match_documents(docs, masks, how)
    listed = F.col(row)["spans"]
    state = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out"))

    def step(done, span):
        mask = F.when(span["action"] == "remove", "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        kept = F.substring("text", (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        return F.when(span["start"] < done["at"], done).otherwise(F.struct(
            (-span["back"]).alias("at"), F.concat(done["out"], F.array(kept, mask)).alias("out")))

    clean = F.aggregate(listed, state, step, lambda done: F.concat(
        F.array_join(done["out"], ""), F.substring("text", (done["at"] + 1).cast("int"), F.length("text"))))
    return matched.withColumn("text", F.when(listed.isNull(), F.col("text")).otherwise(clean)).select(*docs.columns)


def sanitised(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with every span of the text replaced by its kind in brackets, or removed.

    Of spans that overlap, the one that starts first (then the longest) stands for all.
    """
    return _masked(docs, spans, "left")
