"""Language identification by cross-parsing against labelled text.

A text is cut greedily into the longest phrases that occur in a language's reference text. Text
of that language needs few, long phrases; other text needs many. The phrase count, normalised by
text length and reference size, estimates the cross entropy, and the lowest one wins.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 120
CHARS_PER_ROW = 250
SEGMENT = 256
BATCH_CHARS = 1 << 21
_BREAK, _OTHER, _PAD = 0, 1, 2


@dataclass(frozen=True)
class Parser:
    """An automaton whose rows of transitions overlap in one array: from ``state``, ``symbol`` leads
    to ``target[at]``, with ``at = base[state] + symbol``, if ``owner[at]`` is that state. Its size
    follows the reference, not the number of letters. ``root`` has the transitions of state 0, and
    ``cost`` what a phrase that begins with a symbol counts: two if the reference lacks that symbol."""
    base: np.ndarray
    owner: np.ndarray
    target: np.ndarray
    root: np.ndarray
    cost: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """``symbols`` maps a code point to its symbol, one for each learned letter; ``bits`` is, per
    language, the cost of naming a place in the reference."""
    languages: tuple[str, ...]
    symbols: np.ndarray
    parsers: tuple[Parser, ...]
    bits: tuple[float, ...]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton whose paths from state 0 spell all substrings."""
    moves, links, longest, last = [{}], [-1], [0], 0
    for symbol in symbols:
        new = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        links.append(0)
        state = last
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = links[state]
        if state >= 0:
            target = moves[state][symbol]
            if longest[target] == longest[state] + 1:
                links[new] = target
            else:
                split = len(moves)
                moves.append(dict(moves[target]))
                longest.append(longest[state] + 1)
                links.append(links[target])
                links[target] = links[new] = split
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = split
                    state = links[state]
        last = new
    return moves


def _parser(symbols: list[int], width: int) -> Parser:
    automaton = suffix_automaton(symbols)
    base = np.zeros(len(automaton), np.int32)
    root = np.zeros(width, np.int32)  # a symbol the reference lacks leads nowhere
    root[list(automaton[0])] = list(automaton[0].values())
    cost = np.where(root > 0, 1, 2).astype(np.int32)
    cost[_PAD] = 0
    # Rows of several transitions go ever further on; those of one then fill the gaps.
    taken: dict[int, tuple[int, int]] = {}
    at = gap = width
    for state in sorted(range(len(automaton)), key=lambda s: -len(automaton[s])):
        moves = automaton[state]
        if len(moves) > 1:
            while any(at + symbol in taken for symbol in moves):
                at += 1
            base[state] = at
        elif moves:
            while gap in taken:
                gap += 1
            base[state] = gap - next(iter(moves))
        taken.update((int(base[state]) + symbol, (state, to)) for symbol, to in moves.items())
    size = max(taken, default=0) + width + 1
    owner, target = np.full(size, -1, np.int32), np.zeros(size, np.int32)
    places = np.fromiter(taken, np.int64, len(taken))
    owner[places], target[places] = np.array(list(taken.values()), np.int32).reshape(-1, 2).T
    return Parser(base, owner, target, root, cost)


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                    rows: int = ROWS_PER_LANGUAGE, chars: int = CHARS_PER_ROW) -> LanguageModel:
    """Learn from at most ``rows`` texts per label, an excerpt of ``chars`` from each.

    The texts are those with the smallest hashes among all labelled rows, so the choice is
    repeatable and independent of row order; only these excerpts come to the driver. Rows with
    NULL text or label teach nothing. Without any labelled text no language is known, and every
    text is undetermined.
    """
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("order", "text"))
    middle = F.greatest(F.lit(1), (F.length("text") - chars) / 2).cast("int")
    sample = (labelled.select(F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang"))
              .where("text IS NOT NULL AND lang IS NOT NULL")
              .select("lang", F.xxhash64("text").alias("order"),
                      F.substring("text", middle, F.lit(chars)).alias("text"))
              .where(F.col("text").rlike(r"\p{L}"))
              .withColumn("rank", rank).where(F.col("rank") <= rows)
              .select("lang", "text").orderBy("lang", "rank").collect())
    texts: dict[str, list[str]] = {}
    for row in sample:
        texts.setdefault(row["lang"], []).append(row["text"].lower())
    letters = sorted({char for own in texts.values() for t in own for char in t if char.isalpha()})
    table = _symbol_table(letters)
    parsers, bits = [], []
    for own in texts.values():
        data, _ = _symbols(own, table)
        symbols = data.tolist()
        parsers.append(_parser(symbols, _PAD + 1 + len(letters)))
        bits.append(math.log2(len(symbols) + 1))
    return LanguageModel(tuple(texts), table, tuple(parsers), tuple(bits))


def _symbol_table(letters: list[str]) -> np.ndarray:
    """A symbol for every code point: one for each of ``letters``, one for all other letters."""
    table = np.fromiter((_OTHER if chr(c).isalpha() else _BREAK for c in range(0x110000)),
                        np.min_scalar_type(_PAD + len(letters)), 0x110000)
    table[[ord(c) for c in letters]] = _PAD + 1 + np.arange(len(letters))
    return table


def _symbols(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased texts as symbols and their lengths; what lies between words is one break."""
    codes = np.frombuffer("".join(t + "\n" for t in texts).encode("utf-32-le", "replace"), np.uint32)
    data = table[codes]
    keep = data != _BREAK
    keep[1:] |= data[:-1] != _BREAK
    ends = np.cumsum([len(t) + 1 for t in texts])
    kept = np.concatenate([[0], np.cumsum(keep)])
    return data[keep], np.diff(np.concatenate([[0], kept[ends]]))


def _phrases(parser: Parser, lanes: np.ndarray) -> np.ndarray:
    """Phrases in each column of ``lanes``; all columns advance by one symbol at a time."""
    state = np.zeros(lanes.shape[1], np.int32)
    count = np.zeros(lanes.shape[1], np.int32)
    for symbols in lanes:
        at = parser.base[state] + symbols
        goes_on = parser.owner[at] == state
        count += np.where(goes_on & (state > 0), 0, parser.cost[symbols])
        state = np.where(goes_on, parser.target[at], parser.root[symbols])
    return count


def _judge(texts: list[str], model: LanguageModel) -> tuple[list[str], list[float]]:
    data, lengths = _symbols(texts, model.symbols)
    parts = -(-lengths // SEGMENT)
    lanes = np.full((int(parts.sum()), SEGMENT), _PAD, np.int32)
    first = np.cumsum(parts) - parts
    begin = np.cumsum(lengths) - lengths
    place = np.arange(len(data)) + np.repeat(first * SEGMENT - begin, lengths)
    lanes.reshape(-1)[place] = data
    lanes = np.ascontiguousarray(lanes.T)
    owner = np.repeat(np.arange(len(texts)), parts)
    costs = np.stack([bits * np.bincount(owner, _phrases(parser, lanes), len(texts))
                      for parser, bits in zip(model.parsers, model.bits)])
    letters = np.bincount(np.repeat(np.arange(len(texts)), lengths), data != _BREAK, len(texts))
    best = costs.argmin(axis=0)
    ranked = np.sort(costs, axis=0)
    total = ranked[0] + ranked[min(1, len(ranked) - 1)]
    score = 1 - ranked[0] / np.maximum(total, 1e-9) if len(ranked) > 1 else np.ones(len(texts))
    known = letters > 0
    return ([model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)],
            np.where(known, score, 0.0).tolist())


def identify_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` for a whole text of any length.

    ``lang`` is the learned language that needs the fewest normalised phrases; ties go to the
    one that sorts first. ``score`` runs from 0.5 (the runner-up needs as many) towards 1, and is
    1 where a single language is known. NULL, empty and letterless texts are ``und`` with score
    0. Long texts are parsed in segments side by side, which costs each language alike.
    """
    def judge(texts: pa.Array) -> pa.Array:
        langs: list[str] = []
        scores: list[float] = []
        batch: list[str] = []
        size = 0
        for value in texts:
            batch.append((value.as_py() or "").lower())
            size += len(batch[-1])
            if size >= BATCH_CHARS:
                found = _judge(batch, model) if model.languages else _unknown(batch)
                langs, scores, batch, size = langs + found[0], scores + found[1], [], 0
        if batch:
            found = _judge(batch, model) if model.languages else _unknown(batch)
            langs, scores = langs + found[0], scores + found[1]
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                          names=["lang", "score"])

    return F.arrow_udf(judge, "struct<lang:string,score:double>")(text.cast("string"))


def _unknown(texts: list[str]) -> tuple[list[str], list[float]]:
    return [UNDETERMINED] * len(texts), [0.0] * len(texts)
