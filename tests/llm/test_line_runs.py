import hashlib
import string
from collections import defaultdict

import pytest

from fraudlab.llm.line_runs import LineRuns, documents_without_frequent_lines, drop_frequent_lines, line_keys
from tests.conftest import sf_dir
from tests.llm.corpus import frame, odd_texts, save

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(rows):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    held = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n"):
            if len(key(line)) >= 20:
                held[key(line)].add(i)
    out = {}
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(held[key(x)]) < 3 or max(held[key(x)]) == i]
        out[i] = len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()
    return out


def test_lines_of_odd_texts(spark, scratch):
    texts = odd_texts()
    got = documents_without_frequent_lines(spark, save(frame(spark, texts), scratch)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected(list(enumerate(texts)))
    assert sum(r.n_dropped for r in got) == 6


def test_lines_of_the_documents_table(spark):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet").select("doc_id", "text").collect()]
    got = documents_without_frequent_lines(spark, sf_dir("sf0.01")).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected(rows)


def test_batches_in_any_order_give_the_same_keys(spark):
    docs = frame(spark, odd_texts())
    found = []
    for order in ([0, 1, 2], [2, 1, 0], [1, 2, 0]):
        runs = LineRuns(spark, 4)
        for b in order:
            runs.add(line_keys(docs.where(docs.doc_id % 3 == b)))
        assert len(runs.levels) == 2
        found.append(sorted(tuple(r) for r in runs.frequent().collect()))
    assert found[0] and found[0] == found[1] == found[2]


@pytest.mark.parametrize("ids", [[None, None, None], [5, 5, 5, 7, 9]])
def test_missing_and_repeated_ids(spark, ids):
    line = "a line that is long enough to count"
    docs = spark.createDataFrame([(i, f"{line}\n{n}") for n, i in enumerate(ids)], "doc_id long, text string")
    kept = [r.doc_id for r in drop_frequent_lines(docs).collect() if line in r.text]
    assert kept == ([None] * 3 if ids[0] is None else [9])


def test_no_documents(spark):
    assert drop_frequent_lines(frame(spark, [])).count() == 0
