import random
import zlib
from collections import Counter, defaultdict

import pytest

from fraudlab.llm.packing import assign_shards, best_fit, document_shards, pack
from tests.conftest import sf_dir
from tests.llm.corpus import frame, odd_texts, save, sentence


def plain_best_fit(sizes, shards, capacity):
    room, out = [capacity] * shards, []
    for s in sizes:
        fits = [(r, i) for i, r in enumerate(room) if r >= s]
        if not fits:
            return None
        out.append(min(fits)[1])
        room[out[-1]] -= s
    return out


def counted(sizes):
    """(size, how many) in falling order."""
    return sorted(Counter(sizes).items(), reverse=True)


def test_groups_of_one_size_go_where_one_by_one_would_put_them():
    rng = random.Random(1)
    for _ in range(300):
        sizes = sorted((rng.randrange(1, 30) for _ in range(rng.randrange(40))), reverse=True)
        shards, capacity = rng.randrange(1, 9), rng.randrange(60, 200)
        found = best_fit(counted(sizes), shards, capacity)
        assert (found and [s for s, n in found for _ in range(n)]) == plain_best_fit(sizes, shards, capacity)


@pytest.mark.parametrize("sizes, largest", [([5, 5, 4, 4, 3, 3], 8), ([100, 1, 1, 1, 1], 100), ([50, 50, 50, 50], 100), ([], 0), ([7], 7)])
def test_shards_are_as_equal_as_the_groups_allow(sizes, largest):
    load, left = defaultdict(int), sorted(sizes, reverse=True)
    for at, n in pack(counted(sizes), 3):
        load[at] += sum(left[:n])
        del left[:n]
    assert not left and max(load.values(), default=0) == largest


def check(rows, texts, shards=16):
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    slots, of_text = defaultdict(list), defaultdict(set)
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert r[1] == len(text) + 1 and r[2] == zlib.crc32(text) and 0 <= r.shard < shards
        slots[r.shard].append(r.slot)
        of_text[text].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in of_text.values())


def test_odd_texts(spark, scratch):
    texts = odd_texts()
    check(document_shards(spark, save(frame(spark, texts), scratch)).collect(), dict(enumerate(texts)))


def test_sizes_are_near_equal_on_the_documents_table(spark):
    rows = document_shards(spark, sf_dir("sf0.1")).collect()
    check(rows, {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir('sf0.1')}/documents.parquet").collect()})
    load = defaultdict(int)
    for r in rows:
        load[r.shard] += r.size
    assert len(load) == 16 and max(load.values()) < 1.0001 * min(load.values())


def test_a_text_that_a_third_of_the_rows_hold_stays_whole(spark):
    texts = [sentence(0) if i % 3 == 0 else sentence(i) for i in range(900)]
    check(assign_shards(frame(spark, texts), 5).collect(), dict(enumerate(texts)), 5)


def test_no_documents(spark):
    assert assign_shards(frame(spark, [])).count() == 0
