"""Small invented texts that the corpus tests share, odd ones included."""

import random

from pyspark.sql import functions as F

WORDS = "the of and river stone light carry winter glass harbour quiet engine paper seven north field copper".split()


def sentence(seed, n=12):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def odd_texts():
    """Missing, empty, blank, very long, repeated and non-Latin texts, invented for the tests."""
    shared = "\n".join(sentence(s) for s in range(3))
    return [
        None,
        "",
        " \t\n",
        "word",
        "Ünïcode ▁ text  with   spaces and 東京 😀",
        shared + "\n" + sentence(10, 60),
        sentence(11, 60) + "\n" + shared.upper(),
        "  " + shared + "  \n" + sentence(12, 60),
        sentence(13, 60),
        sentence(13, 60),
        "again and again " * 40,
        sentence(14, 30_000),
    ]


def frame(spark, texts, first_id=0):
    rows = [(first_id + i, t, f"host{i % 3}" if i % 4 else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n_words", F.lit("clash"))


def save(df, folder):
    df.write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    return folder
