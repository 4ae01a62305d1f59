"""Ids and texts against the sentencepiece library."""

import os
import struct
from pathlib import Path

from sentencepiece import SentencePieceProcessor

from txnaudit.llm.sentencepiece_codec import Codec, decode, encode

ODD = ["", " ", "a  b   c ", "\n x\t y \n\n  z", "Ünï 漢字 🙂\x00", "▁ mark", "word " * 3000, "x" * 3000, "<s> </s> <unk> <0x41>"]


def field(number: int, value) -> bytes:
    """One field of a protocol buffer."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    if isinstance(value, int):
        return bytes([number << 3, value])
    return bytes([number << 3 | 2, len(value)]) + value


def test_ids_and_round_trip_over_whole_documents(spark, data_root):
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    original = SentencePieceProcessor(model_proto=model)
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet")).select("doc_id", "text").unionByName(
        spark.createDataFrame([(10_000 + k, t) for k, t in enumerate(ODD)], "doc_id long, text string"))
    rows = decode(encode(docs, model), model).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.same and r.ids == original.encode(r.text or "")
        assert r.decoded == original.decode(r.ids)


def test_unigram_scores_and_bytes():
    pieces = [("<unk>", 0.0, 2), ("▁", -3.0, 1), ("a", -2.0, 1), ("b", -2.5, 1), ("ab", -3.1, 1), ("▁ab", -5.0, 1), ("ba", -2.2, 1), ("▁a", -4.9, 1)]
    pieces += [(f"<0x{k:02X}>", -9.0, 6) for k in range(256)]
    model = b"".join(field(1, field(1, t.encode()) + field(2, s) + field(3, k)) for t, s, k in pieces)
    model += field(2, field(3, 1) + bytes([35 << 3 & 127 | 128, 35 >> 4, 1])) + field(3, field(3, 1) + field(4, 0) + field(5, 1))
    codec, original = Codec(model), SentencePieceProcessor(model_proto=model)
    texts = ["abba ab", "ba  aab", "aé b", "", "b\nab"]
    ids, same = codec.encode(texts)
    assert [x.tolist() for x in ids] == original.encode(texts) and all(same)
    assert [codec.decode(x) for x in ids] == texts


def test_clashing_names_and_an_empty_table(spark):
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    df = spark.createDataFrame([(None, "a b", 1)], "ids long, text string, same int")
    assert encode(df, model).columns == ["ids", "text", "same", "ids_", "same_"]
    assert [r.decoded for r in decode(encode(df, model), model, ids="ids_").collect()] == ["a b"]
    assert decode(encode(df.limit(0), model), model, ids="ids_").count() == 0
