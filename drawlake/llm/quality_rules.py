"""Rejects texts that repeat themselves, by the share of characters in repeated passages, and
texts strewn with symbols."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlake.llm.tables import packed, unpacked
from drawlake.llm.text_arrays import (SEPARATORS, STEP, chunks, hash_segments, per_text, repeated,
                                      repeats_earlier, segments)

BASE_WINDOW = 5
#: Largest share of a text's word characters that may lie in repeated windows of so many words.
MAX_REPEATED = {5: 0.30, 6: 0.29, 7: 0.28, 8: 0.27, 9: 0.26, 10: 0.25}
#: Largest share of a text's word characters that may lie in lines equal to an earlier line.
MAX_REPEATED_LINES = 0.30
SYMBOLS = b"#*$%&|<>"
#: Most symbols a word on average; prose has next to none, garbled text has several times as many.
MAX_SYMBOLS = 0.1

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars",
          *[f"dup_chars_{n}" for n in MAX_REPEATED]]
_TYPE = pa.struct([(name, pa.int64()) for name in COUNTS])


def _members(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_SEPARATOR, _SYMBOL = _members(SEPARATORS), _members(SYMBOLS)


def _count(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The columns of ``COUNTS`` for the texts of one chunk."""
    starts, ends, first = segments(~_SEPARATOR[data], bounds)
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    opened = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=opened[1:])  # code points begun before each byte
    chars = opened[ends] - opened[starts]
    symbols = np.searchsorted(np.flatnonzero(_SYMBOL[data]), bounds)

    # Lines that hold a word, and those equal to an earlier one of the same text.
    line_starts, line_ends, first_line = segments(data != 10, bounds)
    word_lines = np.searchsorted(line_starts, starts, "right") - 1
    filled = np.zeros(len(line_starts), bool)
    filled[word_lines] = True
    line_text = np.repeat(np.arange(len(bounds) - 1), np.diff(first_line))[filled]
    hashes = hash_segments(data, line_starts[filled], line_ends[filled])
    dup_lines = np.zeros(len(line_starts), bool)
    dup_lines[filled] = repeats_earlier(
        hashes ^ (line_text.astype(np.uint64) + np.uint64(1)) * STEP)

    # A window of n + 1 words can only repeat where its first n words do.
    words = hash_segments(data, starts, ends)
    salt = (text_of.astype(np.uint64) + np.uint64(1)) * STEP
    rolling, found = np.zeros(len(words), np.uint64), np.arange(len(words))
    covered = []
    for n in range(1, max(MAX_REPEATED) + 1):
        windows = max(0, len(words) - n + 1)
        rolling[:windows] = (rolling[:windows] * np.uint64(0x100000001B3)
                             + (words[n - 1:] ^ words[n - 1:] >> np.uint64(29)))
        if n < BASE_WINDOW:
            continue
        found = found[found + n <= first[text_of[found] + 1]]
        found = found[repeated(rolling[found] ^ salt[found])]
        change = np.zeros(len(words) + 1, np.int64)
        change[found] += 1
        change[found + n] -= 1
        covered.append(np.cumsum(change)[:-1] > 0)
    return [np.diff(first), per_text(chars, first), np.diff(symbols),
            per_text(dup_lines, first_line), per_text(covered[0], first),
            per_text(chars * dup_lines[word_lines], first),
            *[per_text(chars * c, first) for c in covered]]


def _measure(texts: pa.Array) -> pa.Array:
    parts = [_count(data, bounds) for data, bounds in chunks(texts)]
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.empty(0, np.int64)] * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(_TYPE))


def repetition(text: Column) -> Column:
    """A struct of counts that describe how much a text repeats itself.

    Words are runs of characters other than ASCII white space. ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word,
    equal to an earlier line), ``n_repeat_words`` (words in 5-word windows that occur twice or
    more in the text), ``dup_line_chars`` and ``dup_chars_5`` to ``dup_chars_10`` (code points of
    words in repeated lines and in repeated windows of so many words). NULL and empty texts have
    zeros throughout. Windows are compared by rolling 64-bit hashes over the whole text.
    """
    measure = F.arrow_udf(_measure, "struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">")
    return measure(text.cast("string"))


def base_failed(m: Column) -> Column:
    """Fewer than ten words, or over a fifth of the words in repeated 5-word windows."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def passes(m: Column) -> Column:
    """True if neither the base rule, the number of symbols nor any share of repeated characters
    rejects the text."""
    kept = ~base_failed(m) & (m["n_symbols"] <= MAX_SYMBOLS * m["n_words"])
    kept &= m["dup_line_chars"] <= MAX_REPEATED_LINES * m["word_chars"]
    for n, share in MAX_REPEATED.items():
        kept &= m[f"dup_chars_{n}"] <= share * m["word_chars"]
    return kept


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes, unchanged; NULL and empty texts are rejected.

    Repeated rows are judged alike. An empty table stays empty.
    """
    judged = packed(docs, measured=repetition(F.col(f"`{text}`")))
    return unpacked(judged.where(passes(F.col("measured"))), docs)
