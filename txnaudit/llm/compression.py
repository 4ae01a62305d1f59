"""Rules on texts: simple counts, and how well a text compresses.

Text that says the same again and again compresses far better than prose, and encoded or
random characters hardly at all. Prose itself compresses better the longer it is, so the
limits go by length. Besides the whole text, each chunk of it is held against the limits
of its own length, which shows bad stretches in a text that is fine on average.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnaudit.llm.arrow import parts, utf8
from txnaudit.llm.hashing import mix
from txnaudit.llm.shingles import BLANK, Words

#: Bytes below which a band holds, and the least and greatest ratio of plain to compressed size that it allows.
BANDS = [(512, 1.1, 3.0), (2_048, 1.25, 3.5), (8_192, 1.4, 4.0), (65_536, 1.5, 5.0), (float("inf"), 1.5, 6.0)]
CHUNK = 4_096
#: Share of a text's bytes in chunks outside their bands from which it is rejected.
BAD_SHARE = 1 / 3
LEAST_WORDS, REPEATED_PERCENT, WINDOW = 50, 50, 3

BLANKS = bytes(np.nonzero(BLANK)[0].tolist())
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: First bytes of the characters that words are made of.
LETTERS = ~BLANK & ((np.arange(256) & 0xC0) != 0x80)

MEASURES = dict.fromkeys(["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"], pa.int64()) | {
    "ratio": pa.float64(), "bad_share": pa.float64(), "compresses_well": pa.bool_()}
SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "ratio double, bad_share double, compresses_well boolean")


def _in_repeats(words: np.ndarray) -> int:
    """How many words stand in a window of three that occurs twice."""
    windows = np.zeros(max(0, len(words) - WINDOW + 1), np.uint64)
    for k in range(WINDOW):
        windows = mix(windows + words[k:k + len(windows)])
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again, covered = counts[which] > 1, np.zeros(len(words), bool)
    for k in range(WINDOW):
        covered[k:k + len(again)] |= again
    return int(np.count_nonzero(covered))


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def _outside(size: int, ratio: float) -> bool:
    least, most = next((a, b) for below, a, b in BANDS if size < below)
    return not least <= ratio <= most


def _squeezed(text: bytes, compressor) -> tuple[float, float, bool]:
    """The ratio of the whole text, the share of its bytes in chunks outside their bands, and whether it passes."""
    ratio = lambda part: len(part) / len(compressor.compress(part))
    chunks = (text[at:at + CHUNK] for at in range(0, len(text), CHUNK))
    bad = sum(len(c) for c in chunks if _outside(len(c), ratio(c))) / max(1, len(text))
    whole = ratio(text)
    return whole, bad, bad < BAD_SHARE and not _outside(len(text), whole)


def _measured(batches):
    import zstandard

    words, compressor = Words(lower=False), zstandard.ZstdCompressor()
    for batch in parts(batches):
        data, offsets = utf8(batch.column(1))
        hashes, starts = words.hashes(data, offsets)
        rows = []
        for a, b, c, d in zip(offsets[:-1], offsets[1:], starts[:-1], starts[1:], strict=True):
            text = data[a:b]
            whole = text.tobytes()
            rows.append((int(d - c), int(np.count_nonzero(LETTERS[text])), int(np.count_nonzero(SYMBOLS[text])),
                         _repeated_lines(whole), _in_repeats(hashes[c:d]), *_squeezed(whole, compressor)))
        columns = zip(*rows, strict=True) if rows else [()] * len(MEASURES)
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, MEASURES.values())], names=["doc_id", *MEASURES])


def judge_texts(docs: DataFrame) -> DataFrame:
    """Count what each text is made of, and tell which texts to keep.

    docs has doc_id (long) and text. Returns for each row its doc_id, n_words, word_chars (characters in words),
    n_symbols (of #*$%&|<>), n_dup_lines (lines with a word that equal an earlier one), n_repeat_words (words in windows of three
    words that occur twice), base_failed (under 50 words, or over half of them repeated), kept, ratio (plain to compressed size) and
    bad_share (of bytes in chunks that compress too well or too badly).

    Null and empty texts have no words and fail. White space parts words; case counts. Whole texts are read, however
    long. Repeated rows are judged each.
    """
    measured = docs.select("doc_id", "text").mapInArrow(_measured, SCHEMA)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                           (~failed & F.col("compresses_well")).alias("kept"), "ratio", "bad_share")
