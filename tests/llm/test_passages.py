import hashlib
from collections import Counter

import numpy as np

from fraudlab.llm.passages import FMIndex, cut_repeats, documents_without_repeats
from tests.conftest import sf_dir
from tests.llm.corpus import frame, odd_texts, sentence


def expected(rows):
    words = [(t or "").encode().split() for _, t in rows]
    windows = [[tuple(w[i : i + 35]) for i in range(len(w) - 34)] for w in words]
    found = Counter(x for ws in windows for x in ws)
    out = []
    for (i, _), w, ws in zip(rows, words, windows):
        gone = {k + j for k, x in enumerate(ws) if found[x] > 1 for j in range(35)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        out.append((i, len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def digests(df):
    return sorted(((r.doc_id, r.n_words, r.n_removed, hashlib.sha256(r.kept.encode()).hexdigest()) for r in df.collect()), key=str)


def test_matches_in_the_index():
    """The longest match elsewhere, against a plain search."""
    rng = np.random.default_rng(2)
    codes = np.concatenate([rng.integers(1, 4, 300), np.tile([1, 2, 3, 1], 20), rng.integers(1, 90, 200)])
    ends = np.arange(12, len(codes) + 1)
    text = codes.tolist()

    def longest(end):
        for n in range(12, 0, -1):
            part = text[end - n : end]
            if sum(text[i : i + n] == part for i in range(len(text) - n + 1)) > 1:
                return n
        return 0

    assert FMIndex(codes).matches(codes, ends, 12).tolist() == [longest(e) for e in ends]


def test_odd_texts(spark):
    passage, other = sentence(50, 40), sentence(51, 35)
    texts = [*odd_texts(), f"start {passage} end", f"{passage}\n{other}", f" {other}\tx {passage} ", other, sentence(52, 34), sentence(52, 34)]
    texts += [passage[: len(passage) // 2], "a " * 35, "b " * 36]
    assert digests(cut_repeats(frame(spark, texts))) == expected(list(enumerate(texts)))


def test_repeated_rows_and_missing_ids(spark):
    rows = [(None, sentence(1, 50)), (3, sentence(1, 50)), (3, sentence(1, 50)), (3, sentence(2, 50)), (None, sentence(3, 50))]
    assert digests(cut_repeats(spark.createDataFrame(rows, "doc_id long, text string"))) == expected(rows)


def test_documents_table(spark):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted((tuple(r) for r in documents_without_repeats(spark, sf_dir("sf0.01")).collect()), key=str) == expected(rows)


def test_no_documents(spark):
    assert cut_repeats(frame(spark, [])).count() == 0
