import random
import re
from collections import Counter

import pytest

from fraudlab.llm.spelling_variants import Acceptor, spelling_variants
from tests.conftest import sf_dir
from tests.llm.corpus import frame, odd_texts


def one_edit(a, b):
    """Whether exactly one letter is inserted, deleted or replaced between two words."""
    if len(a) > len(b):
        a, b = b, a
    i = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and len(b) - len(a) <= 1 and a[i + (len(a) == len(b)) :] == b[i + 1 :]


def expected(texts, min_chars=5, min_count=3):
    found = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    n = {w: k for w, k in found.items() if len(w) >= min_chars and k >= min_count}
    near = {w: [] for w in n}
    buckets = {}
    for w in n:
        for i in range(len(w) + 1):
            for key in {(w[:i], w[i:]), (w[:i], w[i + 1 :])}:
                buckets.setdefault(key, set()).add(w)
    for group in buckets.values():
        for w in group:
            near[w] += [v for v in group if one_edit(w, v)]
    rows = {}
    for w in n:
        others = set(near[w])
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form = best if best and n[best] >= 2 * n[w] else None
        rows[w] = (form, n[w], len(others), n[form] if form else None)
    root = lambda w: root(rows[w][0]) if rows[w][0] else w
    return {w: (r[0], root(w), *r[1:]) for w, r in rows.items()}


def check(df, want):
    assert {r.word: tuple(r)[1:] for r in df.collect()} == want


@pytest.mark.parametrize("letters, longest", [("ab", 7), ("abcd", 4)])
def test_all_pairs_one_edit_apart_come_once(letters, longest):
    rng = random.Random(longest)
    words = sorted({"".join(rng.choice(letters) for _ in range(rng.randrange(longest + 1))) for _ in range(150)})
    pairs = Counter(tuple(sorted(p)) for p in Acceptor(words).one_edit_apart())
    assert pairs == Counter((i, j) for j in range(len(words)) for i in range(j) if one_edit(words[i], words[j]))


def test_documents_table(spark):
    docs = spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet")
    check(spelling_variants(docs), expected([r.text for r in docs.select("text").collect()]))


def test_invented_misspellings(spark):
    """Words with up to three random edits, in frequencies that make chains of forms."""
    rng, texts = random.Random(1), list(odd_texts())
    for word in ("harbour", "winter", "aaaaaa", "naïveté", "glass"):
        for _ in range(120):
            w = list(word)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                i = rng.randrange(len(w))
                w[i : i + rng.randrange(2)] = rng.choice(["", "a", "é"])
            texts.append(" ".join(["".join(w).title()] * rng.choice([1, 3, 9, 30])))
    want = expected(texts)
    assert any(r[0] and r[0] != r[1] for r in want.values())
    check(spelling_variants(frame(spark, texts)), want)


def test_very_long_words_and_no_words(spark):
    long = "ab" * 20_000
    check(spelling_variants(frame(spark, [f"{long} {long}x"] * 3)), {w: (None, w, 3, 1, None) for w in (long, f"{long}x")})
    assert spelling_variants(frame(spark, [None, "", "12 34"])).count() == 0
    assert spelling_variants(frame(spark, [])).count() == 0
