from collections import Counter

import numpy as np
import pytest

from fraudlab.llm.exact_copies import DOCUMENT_COPIES_SQL, document_copies, marked_copies, merge, pack, unpack, without_copies
from tests.conftest import duck, sf_dir
from tests.helpers import assert_same_rows
from tests.llm.corpus import frame, odd_texts


@pytest.mark.parametrize("n", [1, 2, 3, 100, 5000])
def test_filters_give_back_what_they_hold(n):
    rng = np.random.default_rng(n)
    values = np.unique(np.concatenate((rng.integers(0, 2**64, n, dtype=np.uint64), np.array([0, 2**64 - 1], dtype=np.uint64)[: n - 1])))
    counts = rng.integers(1, 4, len(values))
    got = unpack(*pack(values, counts))
    assert (got[0] == values).all() and (got[1] == counts).all()


def test_merged_filters_add_up():
    rng = np.random.default_rng(1)
    drawn = [rng.integers(0, 300, 200).astype(np.uint64) << np.uint64(55) for _ in range(4)]
    values, counts = merge([unpack(*pack(*np.unique(d, return_counts=True))) for d in drawn])
    assert dict(zip(values.tolist(), counts.tolist())) == Counter(np.concatenate(drawn).tolist())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_match_sql(spark, folder):
    assert_same_rows(document_copies(spark, sf_dir(folder)), duck(sf_dir(folder), ["documents"]), DOCUMENT_COPIES_SQL)


def test_odd_texts(spark):
    texts = [*odd_texts(), *odd_texts(), *["copied text"] * 500, "Copied text", "copied text "]
    got = {r.doc_id: (r["__keep"], r["__size"]) for r in marked_copies(frame(spark, texts)).collect()}
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    assert got == {i: (max(g), len(g)) for g in groups.values() for i in g}


def test_one_row_stays_when_ids_are_missing_or_repeated(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (1, "b c"), (2, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(str, (tuple(r) for r in without_copies(docs).collect()))) == sorted(map(str, [(1, "a"), (None, "b"), (1, "b c"), (3, "")]))
    assert without_copies(docs.limit(0)).count() == 0
