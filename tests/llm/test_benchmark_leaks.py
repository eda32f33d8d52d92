import random

import numpy as np
from pyspark.sql import functions as F

from fraudlab.llm.benchmark_leaks import PASSAGE, STEP, ItemIndex, drop_leaks, leaked_items, leaks
from fraudlab.llm.words import hash_words, split_words
from tests.conftest import sf_dir
from tests.llm.corpus import frame, odd_texts, sentence


def made_index(rng, items=120):
    rows = []
    for i in range(items):
        terms = set(rng.choices(range(12), k=8)) | set(rng.choices(range(12, 400), k=8))
        rows += [(i, 0, t, rng.randrange(1, 4), 16, 0.1 if t < 12 else rng.uniform(1, 5)) for t in terms]
    return ItemIndex(rows, {}, 16.0)


def scores(index, terms):
    out = np.zeros(len(index.item))
    for t in set(terms) & set(index.terms.tolist()):
        at = np.searchsorted(index.terms, t)
        part = slice(index.first[at], index.first[at + 1])
        out[index.unit[part]] += index.weight[part]
    return out


def test_search_finds_all_above_the_threshold():
    """Block-max WAND and the quick bound before it, against every item scored in full."""
    rng = random.Random(5)
    index = made_index(rng)
    found = 0
    for threshold in (0.3, 0.5, 0.8):
        for _ in range(150):
            own = [t for t in index.terms.tolist() if rng.random() < 0.03 or t < 12]
            unit = rng.randrange(len(index.item))
            own += [int(index.terms[np.searchsorted(index.first, i, side="right") - 1]) for i in np.flatnonzero(index.unit == unit) if rng.random() < 0.7]
            want = scores(index, own)
            got = dict(index.search(np.array(own), threshold))
            assert sorted(got) == np.flatnonzero(want >= threshold - 1e-9).tolist()
            assert all(abs(want[i] - s) < 1e-9 for i, s in got.items())
            found += len(got)
    assert found > 200


def test_no_passage_is_ruled_out_wrongly():
    rng = random.Random(6)
    index = made_index(rng)
    text = np.array([rng.randrange(450) for _ in range(4000)])
    for u in range(0, 120, 3):
        own = [int(index.terms[np.searchsorted(index.first, i, side="right") - 1]) for i in np.flatnonzero(index.unit == u)]
        at = rng.randrange(3900)
        text[at : at + len(own)] = own[: len(text) - at]
    kept = set(index.candidates(text, np.arange(len(text)) // STEP, np.arange(len(text)) < STEP).tolist())
    want = {p for p in range(len(text) // STEP) if scores(index, text[p * STEP : p * STEP + PASSAGE].tolist()).max() >= 0.5}
    assert want and want <= kept


def test_planted_items_are_found_and_clean_texts_left_alone(spark):
    """Documents that hold a whole item by plain text search, against those reported."""
    folder = sf_dir("sf0.1")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    items = {r.item_id: r.text.strip() for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    want = {(d, i) for d, t in texts.items() for i, x in items.items() if x in t}
    got = {(r.doc_id, r.item_id) for r in leaked_items(spark, folder).collect()}
    assert want and want <= got
    assert len(got - want) <= 0.02 * len(want)


def test_odd_texts_and_long_items(spark, monkeypatch):
    monkeypatch.setattr("fraudlab.llm.benchmark_leaks.BLOCK_ITEMS", 2)
    items = [(1, sentence(1, 30) + ". " + sentence(2, 10)), (2, sentence(3, 200) + ". Yes"), (3, None), (4, ""), (None, sentence(5)), (6, sentence(6, 25))]
    docs = [*odd_texts(), "", f"{sentence(7, 45)} {items[0][1].upper()} x", f"{sentence(8, 90)} {items[1][1]}", sentence(1, 30), items[5][1]]
    found = leaks(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(13, 1), (14, 2), (16, 6)]
    assert leaks(frame(spark, []), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    none = spark.createDataFrame([], "item_id long, text string")
    assert drop_leaks(frame(spark, docs).withColumn("extra", F.lit(1)), none).count() == len(docs)


def test_repeated_items_and_two_texts_under_one_id(spark):
    one, two, three = (f"{sentence(s, 25)}. {sentence(s + 10, 8)}" for s in (1, 2, 3))
    items = spark.createDataFrame([(1, one)] * 3 + [(2, two), (2, three), (2, three)], "item_id long, text string")
    docs = [f"{sentence(20, 40)} {one}", two, f"{three} {sentence(21, 90)}", f"{two} {three}", sentence(22, 90)]
    found = leaks(frame(spark, docs), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (1, 2), (2, 2), (3, 2)]


def test_clean_texts_stay_when_a_leaking_one_shares_their_id(spark):
    item = f"{sentence(1, 25)}. {sentence(2, 8)}"
    docs = [(None, item), (None, sentence(3, 50)), (None, None), (7, sentence(4, 50)), (7, f"{item} {sentence(5)}"), (8, item)]
    kept = drop_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {tuple(r) for r in kept.collect()} == {docs[1], docs[2], docs[3]}


def test_words_are_compared_without_case():
    upper, lower = (hash_words(split_words([t]), lower=True) for t in (b"SOME Words", b"some words"))
    assert (upper == lower).all()


def test_items_without_an_id_and_altered_short_answers(spark):
    one, two = f"{sentence(1, 25)}. {sentence(2, 5)}", f"{sentence(3, 25)}. {sentence(4, 5)}"
    altered = two.split()
    altered[-3] = "changed"
    other = two.split()[:-5] + sentence(9, 5).split()
    docs = [f"{sentence(20, 40)} {one}", f"{sentence(21, 40)} {' '.join(altered)} {sentence(22, 40)}", " ".join(other), sentence(23, 90)]
    items = spark.createDataFrame([(None, one), (None, one), (5, two)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks(frame(spark, docs), items).collect()} == {(0, None), (1, 5)}
    assert {r.doc_id for r in drop_leaks(frame(spark, docs), items).collect()} == {2, 3}
