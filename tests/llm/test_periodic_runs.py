import hashlib
import random
import re

import numpy as np
import pytest

from fraudlab.llm.periodic_runs import collapse_runs, find_runs, run_summaries
from fraudlab.llm.words import mix
from tests.llm.corpus import frame, odd_texts, sentence


def plain_runs(words, least):
    """All runs by trying every period at every place."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j - i + p >= max(least, 2 * p):
                found.setdefault((i, j - i + p), p)
            i = max(j, i + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def collapsed(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("letters", [1, 2, 3])
def test_every_run_of_short_texts(letters):
    rng = random.Random(letters)
    texts = [[rng.randrange(letters) for _ in range(rng.randrange(40))] for _ in range(1500)]
    for _ in range(1500):
        block = [rng.randrange(letters) for _ in range(rng.randrange(1, 12))]
        texts.append([rng.randrange(letters)] + block * rng.randrange(2, 5) + block[: rng.randrange(len(block))] + [rng.randrange(letters)])
    first = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    found = find_runs(mix(np.array([w for t in texts for w in t], dtype=np.uint64)), first, 4)
    text = np.searchsorted(first, found[:, 0], side="right") - 1
    got = [[] for _ in texts]
    for i, (start, length, period) in zip(text, found):
        got[i].append((int(start - first[i]), int(length), int(period)))
    assert got == [plain_runs(t, 4) for t in texts]


def test_odd_texts(spark):
    phrase = sentence(5, 7)
    texts = [*odd_texts(), f"{sentence(1, 30)} {' '.join([phrase] * 9)} {sentence(2, 30)}", "ha " * 3000, " ".join([sentence(3, 800)] * 4)]
    got = {r.doc_id: r for r in collapse_runs(frame(spark, texts)).collect()}
    short = {r.doc_id: tuple(r)[1:] for r in run_summaries(frame(spark, texts)).collect()}
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 3000, 1)] if text == "ha " * 3000 else plain_runs(words, 12) if len(words) < 5000 else []
        assert [tuple(r) for r in got[i]["__runs"]] == runs and got[i].text == text and got[i].n_words == "clash"
        assert got[i]["__collapsed"] == collapsed(words, runs)
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert short[i] == (len(runs), *best, 1000 * best[1] // best[2] if runs else None, sha(listed), sha(collapsed(words, runs)))


def test_no_documents(spark):
    assert collapse_runs(frame(spark, [])).count() == 0
