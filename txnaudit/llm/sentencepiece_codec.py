"""SentencePiece models run by the tokenizers library.

The model file is a protocol buffer. Its pieces, scores and normaliser settings are
read from it and rebuilt as a tokenizer: unigram scores as they are; for merges, every
pair of pieces that joins into a piece, best score first; blanks as the metaspace mark;
unknown characters as their bytes, where the model has these.

Texts are encoded by their distinct words, several threads to a batch. Each
distinct word's ids are compared with those of the sentencepiece library,
and the texts that hold a word on which the two differ are marked.
"""

from __future__ import annotations

import re
import struct
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, DataType, IntegerType, StringType, StructField, StructType

from txnaudit.llm.storage import fresh
from txnaudit.llm.words import WordIds

MARK = "▁"
NORMAL, UNKNOWN, CONTROL, USER, BYTE = 1, 2, 3, 4, 6
UNIGRAM, BPE = 1, 2


@dataclass
class Model:
    """What a model file says. pieces: text, score and kind, by id."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    charsmap: bytes = b""
    dummy_prefix: bool = True
    squeeze: bool = True
    escape: bool = True


def _fields(data: bytes):
    """Number and value of each field of a message: an int, or the bytes of what is longer."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or number()
        yield key >> 3, data[at:at + size]
        at += size


def read_model(data: bytes) -> Model:
    """Read a model file. Fields that are absent have the format's defaults."""
    model = Model()
    for part, value in _fields(data):
        if part == 1:
            piece = dict(_fields(value))
            model.pieces.append((piece.get(1, b"").decode(), struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0, piece.get(3, NORMAL)))
        elif part == 2:
            model.kind = dict(_fields(value)).get(3, UNIGRAM)
        elif part == 3:
            rules = dict(_fields(value))
            model.charsmap = rules.get(2, b"")
            model.dummy_prefix, model.squeeze, model.escape = (bool(rules.get(k, 1)) for k in (3, 4, 5))
    return model


def build_tokenizer(model: Model):
    """A tokenizer for normalised text, whose blanks are marks and which has its prefix."""
    from tokenizers import Tokenizer, models

    unknown = next((k for k, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN), None)
    has_bytes = any(kind == BYTE for _, _, kind in model.pieces)
    if model.kind == UNIGRAM:
        return Tokenizer(models.Unigram([(text, score) for text, score, _ in model.pieces], unknown, has_bytes))
    if model.kind != BPE:
        raise ValueError("only unigram and merge models are known")
    scores = {text: score for text, score, kind in model.pieces if kind in (NORMAL, USER)}
    merges = [(-score, len(text[:k]), text[:k], text[k:]) for text, score in scores.items() for k in range(1, len(text)) if text[:k] in scores and text[k:] in scores]
    return Tokenizer(models.BPE(
        {text: k for k, (text, _, _) in enumerate(model.pieces)}, [(a, b) for _, _, a, b in sorted(merges)],
        unk_token=None if unknown is None else model.pieces[unknown][0], fuse_unk=True, byte_fallback=has_bytes))


class Decoder:
    """Turns ids back to texts. Needs no tokenizer, only the bytes of each piece."""

    def __init__(self, model: Model):
        self.dummy_prefix = model.dummy_prefix
        self.bytes_of = [bytes([int(text[3:5], 16)]) if kind == BYTE else b"" if kind in (CONTROL, UNKNOWN) else text.replace(MARK, " ").encode() for text, _, kind in model.pieces]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that make no character become replacement marks."""
        text = b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.removeprefix(" ") if self.dummy_prefix else text


class Codec:
    """Encodes texts to ids and back."""

    def __init__(self, data: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import normalizers

        self.model = read_model(data)
        self.decode = Decoder(self.model).decode
        self.tokenizer = build_tokenizer(self.model)
        self.charsmap = normalizers.Precompiled(self.model.charsmap) if self.model.charsmap else None
        self.original = SentencePieceProcessor(model_proto=data)
        self.words = WordIds(self._encode_words)
        self.differing: set[str] = set()
        texts = [text for text, _, kind in self.model.pieces if kind in (NORMAL, USER)]
        #: Marks stand only at the start of pieces, or alone: no piece then joins two words.
        self.parts = all(MARK not in text.lstrip(MARK) for text in texts)
        self.lone = "\n" not in "".join(texts)
        self.cut = re.compile(rf"{MARK}+[^{MARK}\n]*|[^{MARK}\n]+|\n+" if self.lone else rf"{MARK}*[^{MARK}]*")

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        for word, ids, expected in zip(words, found, self._expected(words), strict=True):
            if ids != expected and (self.lone or word != MARK):
                self.differing.add(word)
        return found

    def _expected(self, words: list[str]) -> list[list[int]]:
        """The original library's ids of words after a line end, which joins with nothing, or at a text's start."""
        lead = "\n" if self.lone else ""
        skip = len(self.original.encode(lead))
        if not self.lone and self.model.dummy_prefix:
            words = [w.removeprefix(MARK) for w in words]
        return [ids[skip:] for ids in self.original.encode([lead + w.replace(MARK, " ") for w in words])]

    def normalised(self, text: str) -> str:
        if self.charsmap:
            text = self.charsmap.normalize_str(text)
        if self.model.squeeze:
            text = re.sub(" +", " ", text).strip(" ")
        if text and self.model.dummy_prefix:
            text = " " + text
        return text.replace(" ", MARK) if self.model.escape else text

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        """The ids of each text, and whether both libraries agree on all of its words."""
        words = [self.cut.findall(t) if self.parts else [t] for t in map(self.normalised, texts)]
        words = [[w for w in x if w] for x in words]
        ids = [np.frombuffer(x, "<u4") for x in self.words.ids(words)]
        return ids, [not self.differing or self.differing.isdisjoint(x) for x in words]


@lru_cache(maxsize=1)
def _codec(model: bytes) -> Codec:
    """One codec for all tasks of a worker process, as a new one for each would add up."""
    return Codec(model)


def _encoded(model: bytes, text: str):
    def run(batches):
        codec = _codec(model)
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                ids, same = codec.encode([t or "" for t in part.column(text).to_pylist()])
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                values = np.concatenate([*ids, np.zeros(0, "<u4")]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(offsets, pa.array(values)), pa.array(same, pa.bool_())], [*map(str, range(part.num_columns + 2))])

    return run


def _decoded(model: bytes, ids: str):
    def run(batches):
        decoder = Decoder(read_model(model))
        for batch in batches:
            texts = [None if x is None else decoder.decode(x) for x in map(_numbers, batch.column(ids))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*map(str, range(batch.num_columns + 1))])

    return run


def _numbers(row: pa.ListScalar) -> np.ndarray | None:
    return row.values.to_numpy(zero_copy_only=False) if row.is_valid else None


def _with(df: DataFrame, run, *new: tuple[str, DataType]) -> DataFrame:
    """df with columns made batch by batch."""
    return df.mapInArrow(run, StructType([*df.schema.fields, *(StructField(fresh(df, name), kind) for name, kind in new)]))


def encode(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add `ids`, the token ids of each text, and `same`, whether the original library gives them too.

    A null text counts as empty and has no ids.
    """
    return _with(docs, _encoded(model, text), ("ids", ArrayType(IntegerType())), ("same", BooleanType()))


def decode(encoded: DataFrame, model: bytes, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text of each row's ids; null where these are."""
    return _with(encoded, _decoded(model, ids), (text, StringType()))
