"""Spelling variants against a comparison of every two words. All words are made up."""

import random
import re
from collections import Counter

from tickerforge.llm import spelling

SCHEMA = "doc_id long, text string, word string, n int"


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, x in enumerate(a) if x != b[i]), len(a))
    return a != b and len(b) - len(a) < 2 and a[at + (len(a) == len(b)):] == b[at + 1:]


def slip(rng, word, letters):
    at = rng.randrange(len(word) + 1)
    return word[:at] + rng.choice(["", rng.choice(letters)]) + word[at + rng.randint(0, 1):]


def expected(texts):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    others = {w: [o for o in counts if near(w, o)] for w in counts}
    form = {}
    for w, found in others.items():
        best = min(found, key=lambda o: (-counts[o], o), default=None)
        if best and counts[best] >= 10 * counts[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), counts[w], len(others[w]), counts.get(form.get(w))) for w in counts}


def test_groups_match_brute_force(spark):
    """Few letters, so that words repeat bigrams and have many near words; chains of forms; ties."""
    rng = random.Random(11)
    words = []
    for letters in ("ab", "abcd", "abcdefghéÉß"):
        for _ in range(12):
            word = "".join(rng.choice(letters) for _ in range(rng.randint(7, 12)))
            for often in (450, 45, 4, 3, 2):
                words += [word] * often
                word = slip(rng, word, letters)
    words += ["Abcdefgh"] * 20 + ["abcdefgi"] * 20 + ["abcdefgj"] * 2
    rng.shuffle(words)
    texts = [None, "", "12 -- Ā", "z" * 40_000] + [" ".join(words[i:i + 50]) for i in range(0, len(words), 50)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    got = [tuple(r) for r in spelling.spelling_groups(docs).collect()]
    want = expected(texts)
    assert len(got) == len(want) and set(got) == want
    assert any(w != r and f != r for w, f, r, *_ in want if f), "no chain of forms in the test"


def test_no_words(spark):
    assert spelling.spelling_groups(spark.createDataFrame([(1, None, "", 1)], SCHEMA)).count() == 0
    assert spelling.spelling_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pivots_are_the_cheapest_disjoint_pair():
    rng = random.Random(2)
    for _ in range(500):
        places = sorted(rng.sample(range(12), rng.randint(3, 7)))
        grams = [(p, rng.randint(1, 9)) for p in places]
        cost = dict(grams)
        a, b = spelling.pivots(grams)
        assert b - a >= 2
        assert cost[a] + cost[b] == min(x + y for p, x in grams for q, y in grams if q - p >= 2)
