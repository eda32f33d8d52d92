"""SentencePiece encoding that keeps the place of every piece, and decoding.

Text is normalised by longest-prefix match against the character map compiled
into the model. Along the way each normalised byte records which byte of the
source it came from, so that a piece found in the normalised text projects
back to a span of source bytes.

A missing or empty text has no pieces. Repeated rows are encoded one by one.
"""

from __future__ import annotations

import os
import re
import struct
from array import array

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from fraudlab.llm.words import documents, map_slices

SPACE = "▁"


class CharacterMap:
    """The compiled map: a double-array trie over UTF-8 bytes, then the replacements, each ended by a zero byte."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = array("I", blob[4 : 4 + size])
        self.replacements = blob[4 + size :]
        self.plain = re.compile(b"[" + b"".join(re.escape(bytes([c])) for c in range(128) if not self._starts(c)) + b"]+") if size else None

    def _starts(self, byte: int) -> bool:
        at = self._offset(self.units[0]) ^ byte
        return byte == 32 or (self.units[at] & 0x800000FF) == byte

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that ``text`` has at ``at``."""
        found, node = None, self._offset(self.units[0])
        for i in range(at, len(text)):
            node ^= text[i]
            unit = self.units[node]
            if unit & 0x800000FF != text[i]:
                break
            node ^= self._offset(unit)
            if unit >> 8 & 1:
                found = i + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.replacements[found[1] : self.replacements.index(b"\0", found[1])]

    def apply(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The mapped text, and for each of its bytes and its end the source byte that it came from."""
        if self.plain is None:
            return text, np.arange(len(text) + 1)
        out, came = bytearray(), []
        at = 0
        while at < len(text):
            if run := self.plain.match(text, at):
                out += run[0]
                came.append(np.arange(at, run.end()))
                at = run.end()
                continue
            size, new = self.longest(text, at) or (n := 1 + (text[at] >= 0xC0) + (text[at] >= 0xE0) + (text[at] >= 0xF0), text[at : at + n])
            out += new
            came.append(np.full(len(new), at))
            at += size
        return bytes(out), np.concatenate([*came, [len(text)]]).astype(np.int64)


class PieceEncoder:
    """Encodes and decodes with a SentencePiece model given as bytes."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.dummy, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec.precompiled_charsmap, spec.name = b"", "identity"
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self.inner = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.sizes = np.array([1 if p.type == 6 else len(p.piece.encode()) for p in proto.pieces], dtype=np.int32)

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The text as the pieces see it, with the source byte of each byte and of the end."""
        out, came = self.map.apply(text)
        data = np.frombuffer(out, dtype=np.uint8)
        if self.squeeze:
            space = data == 32
            keep = ~(space & np.concatenate(([True], space[:-1])))
            if keep.any() and space[-1]:
                keep[np.flatnonzero(keep)[-1]] &= not space[np.flatnonzero(keep)[-1]]
            data, came = data[keep], np.concatenate((came[:-1][keep], came[np.flatnonzero(keep)[-1:] + 1]))
        if not len(data):
            return b"", np.zeros(1, dtype=np.int64)
        if self.dummy:
            data, came = np.concatenate(([np.uint8(32)], data)), np.concatenate((came[:1], came))
        width = np.append(np.where(data == 32, 3, 1), 1)
        return data.tobytes().replace(b" ", SPACE.encode()), np.repeat(came, width)

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the pieces, and the first and the end byte of each in the source."""
        flat, came = self.normalise(text)
        if not flat:
            return (np.empty(0, dtype=np.int32),) * 3
        whole = flat.decode("utf-8", "replace")
        ids = np.array(self.inner.encode(whole), dtype=np.int32)
        sizes = self.sizes[ids]
        if (ids == self.inner.unk_id()).any():
            sizes = np.array([len(p.encode()) for p in self.inner.encode(whole, out_type=str)])
        ends = np.cumsum(sizes)
        starts = np.concatenate(([0], ends[:-1]))
        return ids, came[starts].astype(np.int32), came[ends].astype(np.int32)

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.decoder.decode(ids) if ids else []


_loaded: dict[bytes, PieceEncoder] = {}


def _encoder(model: bytes) -> PieceEncoder:
    if model not in _loaded:
        _loaded.clear()
        _loaded[model] = PieceEncoder(model)
    return _loaded[model]


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    bounds = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(parts)))


def _schema(docs: DataFrame, added: dict[str, str]) -> tuple[list[str], str]:
    kept = [f for f in docs.schema if f.name not in added]
    return [f.name for f in kept], ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"{k} {v}" for k, v in added.items())])


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Add piece_ids, piece_starts and piece_ends (source bytes) to ``docs``; columns of these names are replaced."""
    carry, schema = _schema(docs, {"piece_ids": "array<int>", "piece_starts": "array<int>", "piece_ends": "array<int>"})

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        encoder = _encoder(model)
        found = [encoder.encode(t or b"") for t in part.column("text").cast(pa.large_binary()).to_pylist()]
        columns = [_lists([x[i] for x in found]) for i in range(3)]
        return pa.RecordBatch.from_arrays([*(part.column(c) for c in carry), *columns], [*carry, "piece_ids", "piece_starts", "piece_ends"])

    return map_slices(docs, work, schema)


def decode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Add decoded, the text that piece_ids stand for; a missing list decodes to an empty text."""
    carry, schema = _schema(docs, {"decoded": "string"})

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = _encoder(model).decode([x.values.to_numpy().tolist() if x.is_valid else [] for x in part.column("piece_ids")])
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in carry), pa.array(texts, pa.string())], [*carry, "decoded"])

    return docs.mapInArrow(run, schema)


def model_bytes(path: str | None = None) -> bytes:
    """The model file at ``path``, by default piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """Number and digest of each document's piece ids, and the digest of the text that they decode to."""
    encoded = encode_texts(docs.select("doc_id", "text"), model).drop("text", "piece_starts", "piece_ends")
    return decode_pieces(encoded, model).select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the default model."""
    return round_trip(documents(spark, data_dir), model_bytes())
