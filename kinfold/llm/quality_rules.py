"""Document quality rules: repetition and symbol counts, and compression bands.

Compression tells repetitive text (it shrinks far more than prose) and
incompressible text (keys, encoded binaries) apart from prose.  The ratio of
compressed to plain bytes falls with length, so whole documents are held
against limits for their length, and fixed chunks against one band of their
own, which finds bad stretches inside long documents.  Punctuation of prose
costs the compressor as much a byte as the words do, while litter (``###``
behind each word, the bars of an empty table) costs next to nothing: a text
that compresses much better than its bare words is littered.
"""

from __future__ import annotations

import string
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.llm.tables import documents

# Zstandard (level 3) ratios a text may have, by length: from this many bytes on, lowest, highest.  Legal and technical
# prose repeats its terms, so the lowest ratios leave room below it.  They stop falling where the compressor's window ends.
RATIO_LIMITS = (
    (0, 0.40, 2.00),
    (150, 0.40, 1.00),
    (300, 0.40, 0.85),
    (600, 0.37, 0.78),
    (1200, 0.34, 0.72),
    (2400, 0.31, 0.68),
    (5000, 0.28, 0.66),
    (10000, 0.26, 0.65),
    (30000, 0.24, 0.64),
    (100000, 0.22, 0.64),
    (1000000, 0.20, 0.64),
)
CHUNK_BYTES = 2048
CHUNK_LIMITS = (0.32, 0.75)  # of the median full chunk, and of any full chunk
LEAST_TO_BARE_WORDS = 0.95  # ratio of a text to the ratio of its words without punctuation; prose has about 1.0 to 1.05
MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEATED_PERCENT = 30
_SPACES = " \t\n\r\x0b\x0c"
_SYMBOLS = "#*$%&|<>"
_PUNCTUATION = string.punctuation.encode()
_FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "ratio double, chunk_ratio double, top_chunk_ratio double, to_bare_words double, base_failed boolean, kept boolean")


def repeated_window_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """How many words lie in a window of consecutive words that occurs twice or more."""
    starts = len(words) - window + 1
    if starts < 2:
        return 0
    hashed = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(starts, np.uint64)
    for k in range(window):
        mixed = (mixed ^ hashed[k:k + starts]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed)
    same = mixed[order[1:]] == mixed[order[:-1]]
    if not same.any():
        return 0
    repeated = np.zeros(starts, bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for k in range(window):
        covered[k:k + starts] |= repeated
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return len(lines) - len(set(lines))


def ratios(data: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float, float]:
    """Compression ratio of the whole, of the median full chunk and of the least compressible full chunk."""
    whole = len(compressor.compress(data)) / len(data)
    chunks = [len(compressor.compress(data[at:at + CHUNK_BYTES])) / CHUNK_BYTES
              for at in range(0, len(data) - CHUNK_BYTES + 1, CHUNK_BYTES)]
    return (whole, float(np.median(chunks)), max(chunks)) if chunks else (whole, whole, whole)


def to_bare_words(words: list[bytes], compressor: zstandard.ZstdCompressor) -> float:
    """Compression ratio of a text over that of its words without punctuation; 0 if nothing else is left."""
    text = b" ".join(words)
    bare = b" ".join(text.translate(None, _PUNCTUATION).split())
    if not bare:
        return 0.0
    return len(compressor.compress(text)) / len(text) * len(bare) / len(compressor.compress(bare))


def judge(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    text = text or ""
    data = text.encode()
    words = data.split()
    repeated = repeated_window_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    whole, middle, top = ratios(data, compressor) if data else (0.0, 0.0, 0.0)
    _, low, high = RATIO_LIMITS[bisect_right(RATIO_LIMITS, len(data), key=lambda limit: limit[0]) - 1]
    littered = to_bare_words(words, compressor)
    kept = not failed and low <= whole <= high and littered >= LEAST_TO_BARE_WORDS
    if kept and len(data) >= CHUNK_BYTES:
        kept = middle >= CHUNK_LIMITS[0] and top <= CHUNK_LIMITS[1]
    return (len(words), len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, _SYMBOLS)),
            repeated_lines(text), repeated, whole, middle, top, littered, failed, kept)


def _judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    compressor = zstandard.ZstdCompressor(level=3)
    columns = [field.split()[0] for field in _FIELDS.split(", ")]
    for texts in batches:
        yield pd.DataFrame([judge(t, compressor) for t in texts], columns=columns)


def quality_report(text: Column | str) -> Column:
    """Counts, ratios and verdict of a text column as one struct.

    Words are runs of anything but space and the control characters tab to
    carriage return.  ``base_failed`` marks texts with fewer than 20 words or
    with over 30 % of their words in repeated 8-word windows; ``kept`` also
    asks for compression ratios inside the limits: of the whole, of its fixed
    chunks, and against the text's bare words.  Symbols (``#*$%&|<>``) and
    repeated lines are only counted.  Null counts as empty, and an empty text
    fails.
    """
    return F.pandas_udf(_judged, _FIELDS)(text)


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes the rules, with all their columns."""
    return docs.where(quality_report("text")["kept"])


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    return documents(spark, folder).select("doc_id", quality_report("text").alias("report")).select(
        "doc_id", "report.n_words", "report.word_chars", "report.n_symbols", "report.n_dup_lines",
        "report.n_repeat_words", "report.base_failed", "report.kept", "report.ratio")
