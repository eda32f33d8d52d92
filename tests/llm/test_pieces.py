import hashlib

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from fraudlab.llm.pieces import PieceEncoder, documents_round_trip, encode_texts, model_bytes
from tests.conftest import sf_dir
from tests.llm.corpus import frame, odd_texts, save


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=model_bytes())


def check(got, rows, library):
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = {}
    for i, t in rows:
        ids = library.encode(t or "")
        want[i] = len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == want


def test_ids_equal_those_of_the_library(spark, scratch, library):
    texts = odd_texts() + ["<s> </s> <unk> <0x41>", "a\x00b\r\n\tc", "▁▁a ▁ b ", "   ", " lead", "trail  "]
    check(documents_round_trip(spark, save(frame(spark, texts), scratch)), enumerate(texts), library)


def test_documents_table(spark, library):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet").select("doc_id", "text").collect()]
    check(documents_round_trip(spark, sf_dir("sf0.01")), rows, library)


def test_pieces_tile_the_source(spark):
    model = model_bytes()
    names = sentencepiece.SentencePieceProcessor(model_proto=model)
    for r in encode_texts(frame(spark, odd_texts()), model).collect():
        source = (r.text or "").encode()
        for i, a, b, after in zip(r.piece_ids, r.piece_starts, r.piece_ends, [*r.piece_starts[1:], len(source)]):
            assert b == after
            if not names.is_byte(i) and "▁" not in (r.text or ""):
                assert source[a:b].decode() == names.id_to_piece(i).replace("▁", " ")[-len(source[a:b].decode()) or 99 :]


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_character_map_follows_the_library(rule):
    """A model with a compiled character map: normalised text and source places equal the library's."""
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=True)
    proto = sentencepiece_model_pb2.ModelProto.FromString(model_bytes())
    spec = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    proto.normalizer_spec.CopyFrom(spec)
    encoder = PieceEncoder(proto.SerializeToString())
    for text in [t or "" for t in odd_texts()[:9]] + ["ﬁne Ｆｕｌｌ ①②  ½ é ​x\t ガﾞ ", "  ", "Å Ω K"]:
        flat, came = encoder.normalise(text.encode())
        assert flat.decode() == library.normalize(text)
        assert np.all(np.diff(came) >= 0) and came[-1] <= len(text.encode())
        assert list(encoder.encode(text.encode())[0]) == sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString()).encode(text)
