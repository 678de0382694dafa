"""Each stage of the corpus pipeline on what the one before it kept. All texts are made up."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

LICENCE = "This line is written below many of the documents"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Sixty ordinary texts, most with a shared line, a copy of one, and two texts that are too short."""
    rng = random.Random(21)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 9))) for _ in range(3000)]
    texts = ["\n".join([" ".join(rng.choices(words, k=80)), *([LICENCE] if i % 4 else [])]) for i in range(60)]
    texts += [texts[8]]  # a third copy would share its only line with two others
    texts += ["too short", None]
    where = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or ""), i) for i, t in enumerate(texts)],
                          "doc_id long, text string, lang string, source string, n_chars long, _lines int"
                          ).write.parquet(f"{where}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{where}/labels.parquet")
    return where


def test_every_stage_works_on_what_is_left(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        kept[name] = docs.collect()
        if name != "packing":
            assert docs.columns == columns
    assert sorted(r.doc_id for r in kept["quality rules"]) == list(range(61))
    assert sum(LICENCE in r.text for r in kept["line dedup"]) == 1 and len(kept["line dedup"]) == 61
    assert all(r.n_chars == len(r.text) for r in kept["line dedup"])
    assert len(kept["near dedup"]) == 60 and 8 in {r.doc_id for r in kept["near dedup"]}
    mixed = [r.doc_id for r in kept["source mix"]]
    assert set(mixed) <= set(range(61)) and max(map(mixed.count, mixed)) <= 2
    assert {r.doc_id for r in kept["packing"]} == set(mixed)
    assert all(r.offset + r.length <= 2048 for r in kept["packing"])
