"""Vectorised word splitting and hashing for text columns, and shared job helpers.

A word is a maximal run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return. Words are kept as offsets into one byte buffer
with a 64-bit hash each, so that windows and shingles of words become array
operations over a whole slice of documents.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

#: Bytes of text handled at a time; one longer text is handled alone.
SLICE_BYTES = 4 << 20
#: The same where each row gets its own result, so that larger slices bring nothing.
ROW_SLICE_BYTES = 1 << 20

SPACES = b" \t\n\x0b\x0c\r"
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True

BYTE_CODES = np.frombuffer(hashlib.shake_128(b"byte codes").digest(8 * 256), dtype=np.uint64)
_LOWER_CODES = BYTE_CODES.copy()
_LOWER_CODES[ord("A") : ord("Z") + 1] = BYTE_CODES[ord("a") : ord("z") + 1]
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """Words of several texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def split_words(texts: list[bytes]) -> Words:
    """Find the words of every text."""
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    space = _IS_SPACE[data]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], space)).view(np.int8)))
    starts, ends = edge[0::2], edge[1::2]
    bounds = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)))
    return Words(data, starts, ends, np.searchsorted(starts, bounds))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order is as good as random."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def powers(n: int, base: np.uint64 = _BASE) -> np.ndarray:
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


#: Bytes of text hashed at a time; a longer word is a block of its own.
HASH_BLOCK = 1 << 16
_POWERS = powers(HASH_BLOCK)
_INVERSE_POWERS = powers(HASH_BLOCK, np.uint64(pow(int(_BASE), -1, 1 << 64)))
#: Bytes from which on a word is hashed by BLAKE2: sums of powers modulo 2^64 are equal for some regular patterns of 1,024 bytes or more.
LONG_WORD = 33


def hash_words(words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; ``lower`` takes A-Z as a-z.

    Running sums over a block of text hold all words in it: the difference of
    two, divided by the power at which the word begins, is the word's own sum.
    """
    codes, out, at = _LOWER_CODES if lower else BYTE_CODES, np.empty(len(words.starts), dtype=np.uint64), 0
    while at < len(out):
        begin = words.starts[at]
        to = max(at + 1, int(np.searchsorted(words.ends, begin + HASH_BLOCK, side="right")))
        data = words.data[begin : words.ends[to - 1]]
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.multiply(codes[data], (_POWERS if len(data) <= HASH_BLOCK else powers(len(data)))[: len(data)], out=sums[1:])
        np.cumsum(sums, out=sums)
        starts = words.starts[at:to] - begin
        out[at:to] = (sums[words.ends[at:to] - begin] - sums[starts]) * _INVERSE_POWERS[starts]
        at = to
    out = mix(out)
    for i in np.flatnonzero(words.ends - words.starts >= LONG_WORD):
        word = words.data[words.starts[i] : words.ends[i]].tobytes()
        out[i] = int.from_bytes(hashlib.blake2b(word.lower() if lower else word, digest_size=8).digest(), "little")
    return out


def hash_windows(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` neighbours; the last ``size - 1`` starts have none."""
    n = len(values) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k, p in enumerate(powers(size)):
        out += values[k : k + n] * p
    return mix(out)


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Positions at which a window of ``size`` words fits inside its own text."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    shift = np.repeat(first[:-1] - (np.cumsum(counts) - counts), counts)
    return np.arange(counts.sum()) + shift


def as_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Texts in UTF-8; a missing text is empty."""
    return [v or b"" for v in column.cast(pa.large_binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds about ``size`` bytes of text or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
        begin = held = 0
        for i, n in enumerate(sizes):
            if held and held + n > size:
                yield batch.slice(begin, i - begin)
                begin, held = i, 0
            held += n + 1
        yield batch.slice(begin)


def map_slices(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, text: str = "text") -> DataFrame:
    """Apply ``work`` to bounded slices of the rows of ``df``."""

    def run(batches):
        for part in slices(batches, text, ROW_SLICE_BYTES):
            yield work(part)

    return df.mapInArrow(run, schema)


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder of ``spark.checkpoint.dir`` and go on from there.

    The rows and their partitions are fixed from here on, also when an executor
    is lost.
    """
    context = df.sparkSession.sparkContext
    folder = context.getCheckpointDir() or df.sparkSession.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Like checkpointed, but as a compressed Parquet table, which takes less room where rows hold whole texts."""
    spark = df.sparkSession
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    folder = f"{root.rstrip('/')}/rows-{uuid.uuid4().hex}"
    df.write.parquet(folder, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
