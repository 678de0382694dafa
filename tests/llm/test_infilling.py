"""Rearranged documents against a plain statement of the rules, and back again. All texts are made up."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickerforge.llm import infilling

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [None, "", " ", "word", " two\twords \n", "né e \U0001f600 <P", "has <M> inside", "P>a b c<", "x" * 9000,
         "a long text  " * 3000]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = sha(f"42:{'' if doc_id is None else doc_id}")
    one, two, share, order = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or share % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in (one, two))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if order % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_match_the_rules(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "en", 3) for i in range(120)] + [(7, TEXTS[7], "en", 3), (None, "a b", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int").repartition(3)
    got = infilling.fill_in_middle(docs, [docs.form.alias("lang")]).collect()
    assert len(got) == len(rows) and {r.lang for r in got} == {"en", None}
    texts = {r[0]: r[1] for r in rows}
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, texts[r.doc_id])
        assert r.output_sha256 == sha(r.output) and r.restored_sha256 == sha(texts[r.doc_id] or "")
    assert {r.form for r in got} == {"plain", "spm", "psm"}
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text("a <>PSMé\n"), st.integers(0, 99), st.integers(0, 99), st.sampled_from(["psm", "spm"]))
def test_any_arrangement_can_be_undone(text, one, two, form):
    raw = text.encode()
    if any(s in raw for s in infilling.SENTINELS):
        return
    places = [0, *infilling.unit_ends(raw).tolist()]
    assert len(places) - 1 == len(UNIT.findall(text))
    first, second = sorted(places[x % len(places)] for x in (one, two))
    table = infilling.arranged(raw, form, first, second)
    assert infilling.restored(table.text(), form).text() == raw
    assert table.sha256() == hashlib.sha256(table.text()).hexdigest()


@pytest.mark.parametrize("places", [(0, 0), (2, 7), (3, 3), (9, 9), (0, 9), (4, 5)])
def test_cuts_across_pieces(places):
    table = infilling.PieceTable([(b"xabcx", 1, 4), (b"def", 0, 3), (b"ghi", 0, 3)])
    parts = table.cut(*places)
    whole = b"abcdefghi"
    assert [p.text() for p in parts] == [whole[:places[0]], whole[places[0]:places[1]], whole[places[1]:]]
