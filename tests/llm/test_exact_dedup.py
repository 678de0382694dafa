"""Exact copies against a brute-force version; an index that grows load by load. All texts are made up."""

import re
from collections import defaultdict

import pytest

from tickerforge.llm import exact_dedup

SCHEMA = "doc_id long, text string, digest string, doc int, keep_id int"


@pytest.fixture()
def texts():
    """Copies that differ in white space, nulls, a row that stands twice, one without id, and a very long text."""
    words = ["a b", "a  b", "a\t\nb", " a b", "A b", "", None, " ", " ", "\n", "a b", "x y " * 50_000]
    rows = [(i * 7 % 41, words[i % len(words)]) for i in range(41)]
    return [*rows, rows[3], (None, "a b"), (None, "only here")]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA).repartition(3)


def test_copies_match_brute_force(spark, texts, tmp_path):
    groups = defaultdict(list)
    for i, text in texts:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = []
    for ids in groups.values():
        keep = min((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep) for i in ids]
    index = exact_dedup.DigestIndex(spark, str(tmp_path / "index"), buckets=4)
    marked = exact_dedup.digests(frame(spark, texts))
    index.add(marked)
    got = exact_dedup.copies(marked, index).drop("digest").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_rare_texts_are_joined_as_well(spark, monkeypatch, texts, tmp_path):
    """With another border between hot and rare texts nothing changes."""
    index = exact_dedup.DigestIndex(spark, str(tmp_path / "index"), buckets=4)
    marked = exact_dedup.digests(frame(spark, texts))
    index.add(marked)
    want = sorted(exact_dedup.copies(marked, index).collect(), key=str)
    for share in (0, 10):
        monkeypatch.setattr(exact_dedup, "HOT_SHARE", share)
        assert sorted(exact_dedup.copies(marked, index).collect(), key=str) == want


def test_later_loads_keep_only_new_texts(spark, tmp_path):
    folder = str(tmp_path / "index")
    first = frame(spark, [(5, "one"), (6, "one"), (7, "two")])
    second = frame(spark, [(1, "two"), (2, "three"), (3, "three"), (3, "three")])
    index = exact_dedup.DigestIndex(spark, folder, buckets=3)
    index.add(exact_dedup.digests(first))
    reopened = exact_dedup.DigestIndex(spark, folder)
    reopened.add(exact_dedup.digests(second))
    reopened.add(exact_dedup.digests(first))  # a load that is repeated changes nothing
    assert sorted(r.keep_id for r in reopened.rows().collect()) == [2, 5, 7]
    assert [r.doc_id for r in exact_dedup.unique_documents(second, reopened).collect()] == [2]
    kept = exact_dedup.unique_documents(first, reopened)
    assert kept.columns == first.columns and sorted(r.doc_id for r in kept.collect()) == [5, 7]


def test_no_documents(spark, tmp_path):
    index = exact_dedup.DigestIndex(spark, str(tmp_path / "index"))
    marked = exact_dedup.digests(frame(spark, []))
    index.add(marked)
    assert exact_dedup.copies(marked, index).count() == 0


def test_the_index_is_not_shuffled(spark, tmp_path):
    index = exact_dedup.DigestIndex(spark, str(tmp_path / "index"), buckets=8)
    marked = exact_dedup.digests(frame(spark, [(1, "a")]))
    index.add(marked)
    joined = marked.join(index.rows().hint("merge"), "digest", "left_anti")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1
