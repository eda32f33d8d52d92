from collections import Counter

from fraudlab.llm.host_rules import document_verdicts, host_rates, keep_good, measure
from tests.conftest import sf_dir
from tests.llm.corpus import frame, odd_texts, save, sentence

SPACES = " \t\n\x0b\x0c\r"


def expected(text):
    text = text or ""
    words = [w.decode() for w in text.encode().split()]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    found = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    n = len(words)
    return (
        n,
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(repeated),
        n < 20 or 100 * len(repeated) > 30 * n,
    )


def test_counts_of_odd_texts(spark, scratch):
    texts = odd_texts()
    got = document_verdicts(spark, save(frame(spark, texts), scratch)).collect()
    assert {r[0]: tuple(r[1:7]) for r in got} == {i: expected(t) for i, t in enumerate(texts)}
    assert not any(r.kept and r.base_failed for r in got)


def test_verdicts_follow_the_labels(spark):
    folder = sf_dir("sf0.1")
    rows = spark.read.parquet(f"{folder}/labels.parquet").join(document_verdicts(spark, folder), "doc_id").where("not base_failed").collect()
    good, bad = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) >= 0.98 * len(good)
    assert sum(bad) <= 0.2 * len(bad)


def test_a_bad_host_takes_its_documents_along_but_a_small_one_does_not(spark):
    junk = "%%% ".join(WORD for WORD in sentence(1, 40).split())
    rows = [(i, sentence(i, 40), f"good{i % 20}") for i in range(400)]
    rows += [(1000 + i, junk if i % 10 else sentence(i, 40), "bad") for i in range(300)]
    rows += [(2000, junk, "small"), (2001, sentence(7, 40), "small")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    verdict = {r["__host"]: r["__rates"].rejected for r in host_rates(measure(docs, ["source"])).collect()}
    assert verdict["bad"] and not verdict["small"] and not verdict["good3"]
    kept = {r.doc_id for r in keep_good(docs).collect()}
    assert 2001 in kept and 2000 not in kept and not any(1000 <= i < 2000 for i in kept) and len(kept) == 401


def test_bad_documents_without_a_host_leave_the_others_alone(spark):
    junk = "%%% ".join(sentence(1, 40).split())
    rows = [(i, sentence(i, 40), f"good{i % 20}") for i in range(200)]
    rows += [(1000 + i, junk if i % 10 else sentence(i, 40), None if i % 4 else "") for i in range(300)]
    kept = {r.doc_id for r in keep_good(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept == {*range(200), *range(1000, 1300, 10)}


def test_no_documents(spark):
    assert keep_good(frame(spark, [])).count() == 0


def test_clean_texts_in_other_scripts_stay(spark):
    """Invented sentences in Russian and Greek, each with a Latin acronym."""
    russian, greek = "река камень свет несет зима стекло гавань тихий мотор бумага семь север поле".split(), "ποτάμι πέτρα φως χειμώνας γυαλί λιμάνι ήσυχο χαρτί επτά βορράς χωράφι".split()
    rows = [(i, " ".join(f"{words[(i * k + k) % len(words)]}{k}" for k in range(1, 40)) + " NATO", f"host{i % 2}") for i in range(50) for words in (russian, greek)]
    assert keep_good(spark.createDataFrame(rows, "doc_id long, text string, source string")).count() == 100
    shouted = [(i, sentence(i, 40).upper(), "loud") for i in range(5)]
    assert keep_good(spark.createDataFrame(shouted, "doc_id long, text string, source string")).count() == 0


def test_columns_with_the_names_of_results(spark):
    docs = frame(spark, [sentence(i, 40) for i in range(5)])
    docs = docs.selectExpr("*", "1 AS host_rejected", "'x' AS rate_short", "doc_id AS n", "2 AS kept")
    assert sorted(map(tuple, keep_good(docs).collect())) == sorted(map(tuple, docs.collect()))
