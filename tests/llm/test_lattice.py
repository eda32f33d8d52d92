import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pytest

from fraudlab.llm.lattice import PieceLattice, document_likelihood, score_texts
from fraudlab.llm.pieces import model_bytes
from tests.conftest import sf_dir
from tests.llm.corpus import frame, odd_texts


def plain(word, weights):
    """Each cut of the word, written out: total probability and expected use of every piece."""
    text, total, used = b" " + word, 0.0, Counter()
    for cuts in itertools.product([0, 1], repeat=len(text) - 1):
        at = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(text)]
        parts = [text[a:b] for a, b in itertools.pairwise(at)]
        chance = math.prod(weights.get(p, 0) for p in parts)
        total += chance
        for p in parts:
            used[p] += chance
    return total, {p: n / total for p, n in used.items() if n}


def test_forward_sums_over_all_segmentations():
    pieces = [b" ", b" a", b" ab", b"a", b"b", b"c", b"ab", b"bc", b"abc", b"ca"]
    weights = np.random.default_rng(3).dirichlet(np.ones(len(pieces)))
    lattice = PieceLattice(pieces, np.log(weights))
    words = [b"a", b"abc", b"abcab", b"cab", b"bbb", b"abcabca"]
    want = [plain(w, dict(zip(pieces, weights))) for w in words]
    counts = np.zeros(len(pieces))
    for where, codes in lattice.by_length(words):
        assert np.allclose(lattice.forward(codes)[0, :, -1], [math.log(want[i][0]) for i in where])
        counts += lattice.expected(codes, 0)
    assert np.allclose(counts, [sum(u.get(p, 0) for _, u in want) for p in pieces])


def check_base(rows, texts, held):
    words = {i: (t or "").encode().lower().split() for i, t in texts.items()}
    counts = Counter(w for i, ws in words.items() if not held(i) for w in ws)
    ends = sum(not held(i) for i in texts)
    n, v = sum(counts.values()) + ends, len(counts) + (ends > 0)
    base = lambda c: math.log10((c + 0.1) / (n + 0.1 * (v + 1)))
    for r in rows:
        ws = words[r.doc_id]
        assert (r.n_tokens, r.train_tokens) == (len(ws) + 1, n)
        assert r.n_known == sum(w in counts for w in ws) + (ends > 0)
        assert r.base_score == pytest.approx(sum(base(counts[w]) for w in ws) + base(ends), rel=1e-9)
        assert r.score <= 0


def test_documents_table(spark):
    folder = sf_dir("sf0.01")
    rows = document_likelihood(spark, folder).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    check_base(rows, texts, lambda i: zlib.crc32(str(i).encode()) % 10 == 0)
    held = [r for r in rows if r.held_out]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held)


def test_rare_words_go_through_the_join(spark, monkeypatch):
    monkeypatch.setattr("fraudlab.llm.lattice.HEAD_WORDS", 5)
    texts = dict(enumerate(odd_texts()))
    docs = frame(spark, list(texts.values())).selectExpr("doc_id", "text", "source as lang", "doc_id % 5 != 4 as learn")
    check_base(score_texts(docs, model_bytes()).collect(), texts, lambda i: i % 5 == 4)


@pytest.mark.parametrize("learn, n", [("false", 12), ("true", 0)])
def test_nothing_to_learn_from(spark, learn, n):
    docs = frame(spark, odd_texts()[:n]).selectExpr("doc_id", "text", "source as lang", f"{learn} as learn")
    assert score_texts(docs, model_bytes()).count() == n
