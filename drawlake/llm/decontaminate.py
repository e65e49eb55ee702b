"""Finds benchmark items that leaked into a corpus, word edits included.

A random walk over the words of a window, which at each step stays at a word or goes on as a hash of
the word and the step says, turns edits that shift words into few differing places (the CGK
embedding). So an item and an edited copy often agree in places sampled from their walks. Windows of
an item's own size are looked up by such samples, often enough to reach a stated recall, and each item
found is confirmed by the exact edit distance. Only windows with enough of the benchmark's runs
of three words are embedded; every copy within the edits allowed has them.

Items too short for this are cut into one piece more than the edits allowed, one of which any copy holds
unchanged, and searched for by these pieces.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlake.llm.tables import packed, stored, unpacked
from drawlake.llm.text_arrays import STEP, chunks, hash_segments, segments

MAX_EDITS = 0.2  # of an item's words
LONGEST_PIECE = 8  # words; of a longer piece the first ones are searched for
BLOCK_ITEMS = 10_000
SHORT_ITEM = 10  # words; shorter items are searched for by their pieces
SAMPLED = 3  # places that make a key
WALKS = 48  # with a key each; find 99 % of copies with a fifth of the words edited
WALK_STEPS = 1.2  # times the words of an item
_FILTER_BITS = 21
_RUN_BITS = 19
WINDOWS = 1 << 12  # embedded at once

_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


@dataclass(frozen=True)
class Walks:
    """Random walks for the items of one length: the factors that decide each step, the places
    sampled from each walk, and for each walk the sorted keys with their items."""
    factors: np.ndarray
    places: np.ndarray
    keys: np.ndarray
    items: np.ndarray


@dataclass(frozen=True)
class ItemIndex:
    """Words of all items with their bounds and the edits allowed. ``walks`` finds items by length
    and ``known`` has, for the hash of each run of three words, a bit for each length of item that holds
    it. For short items, ``pieces`` has for each
    size the sorted keys with the word at which each piece begins; ``seen`` marks the keys' first bits."""
    ids: list
    words: np.ndarray
    first: np.ndarray
    allowed: list[int]
    pieces: dict[int, tuple[np.ndarray, np.ndarray]]
    seen: np.ndarray
    walks: dict[int, Walks]
    known: np.ndarray


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = segments(_IN_WORD[data], bounds)
    return hash_segments(data, starts, ends), first


def _runs(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each size of piece, a key for the run of so many words that begins at each word."""
    keys = np.zeros(len(words), np.uint64)
    for size in range(1, LONGEST_PIECE + 1):
        keys = keys[:max(0, len(words) - size + 1)] * STEP + words[size - 1:]
        yield size, keys


def _threes(words: np.ndarray) -> np.ndarray:
    """A short hash of every word with the next two."""
    return ((words[:-2] * STEP + words[1:-1]) * STEP + words[2:]) * STEP >> np.uint64(64 - _RUN_BITS)


def _bit(size: np.ndarray | int) -> np.ndarray:
    return np.uint64(1) << np.asarray(size % 64, np.uint64)


def _keys(words: np.ndarray, starts: np.ndarray, size: int, factors: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each walk and start, the key of a window of ``size`` words: what the walk meets at its places."""
    at = np.zeros((len(factors), len(starts)), np.int64)
    keys = np.zeros(at.shape, np.uint64)
    for step in range(int(places.max()) + 1):
        met = np.where(at < size, words[np.minimum(starts + at, len(words) - 1)], np.uint64(0))
        sampled = (places == step).any(axis=1)
        keys[sampled] = (keys[sampled] + met[sampled]) * STEP
        at += (met * factors[:, step, None] >> np.uint64(63)).astype(np.int64)
    return keys


def _walks(words: np.ndarray, starts: np.ndarray, items: np.ndarray, size: int) -> Walks:
    steps, random = int(WALK_STEPS * size), np.random.default_rng(size)
    factors = random.integers(0, 2**64, (WALKS, steps), dtype=np.uint64) | np.uint64(1)
    places = np.stack([random.choice(steps, SAMPLED, replace=False) for _ in range(WALKS)])
    keys = _keys(words, starts, size, factors, places)
    order = np.argsort(keys, axis=1)
    return Walks(factors, places, np.take_along_axis(keys, order, 1), items[order])


def index_items(items: list[tuple[object, str]], max_edits: float) -> ItemIndex:
    """Index (id, lower-cased text) pairs; an item without a word can't be found."""
    texts = pa.array([t for _, t in items], pa.string())
    parts = [_words(data, bounds) for data, bounds in chunks(texts, 1 << 62)]
    words, first = parts[0] if parts else (np.empty(0, np.uint64), np.zeros(1, np.int64))
    allowed = [int(max_edits * n) for n in np.diff(first).tolist()]
    begins = defaultdict(list)
    for start, end, edits in zip(first.tolist(), first[1:].tolist(), allowed):
        if end - start >= SHORT_ITEM:
            continue
        cuts = [start + (end - start) * i // (edits + 1) for i in range(edits + 2)]
        for begin, until in zip(cuts, cuts[1:]):
            begins[min(until - begin, LONGEST_PIECE)].append(begin)
    seen = np.zeros(1 << _FILTER_BITS, bool)
    pieces = {}
    for size, keys in _runs(words):
        if size in begins:
            begin = np.array(begins[size])
            order = np.argsort(keys[begin])
            pieces[size] = keys[begin][order], begin[order]
            seen[keys[begin] >> np.uint64(64 - _FILTER_BITS)] = True
    sizes = np.diff(first)
    walks = {n: _walks(words, first[:-1][sizes == n], np.flatnonzero(sizes == n), n)
             for n in np.unique(sizes[sizes >= SHORT_ITEM]).tolist()}
    known = np.zeros(1 << _RUN_BITS, np.uint64)
    item = np.repeat(np.arange(len(sizes)), sizes)
    inside = (item[:-2] == item[2:]) & (sizes[item[2:]] >= SHORT_ITEM)
    np.bitwise_or.at(known, _threes(words)[inside], _bit(sizes[item[2:]][inside]))
    return ItemIndex([i for i, _ in items], words, first, allowed, pieces, seen, walks, known)


def edit_distance_within(item: np.ndarray, window: np.ndarray) -> int:
    """Fewest word edits that turn ``item`` into some run of words of ``window``."""
    places = np.arange(len(window) + 1)
    row = np.zeros(len(window) + 1, np.int64)
    for word in item:
        new = row + 1
        np.minimum(new[1:], row[:-1] + (window != word), out=new[1:])
        row = np.minimum.accumulate(new - places) + places
    return int(row.min())


def _windows(words: np.ndarray, index: ItemIndex) -> Iterator[tuple[int, np.ndarray]]:
    """For each length of item, the words at which a copy of such an item can begin.

    An edit breaks up three runs of three words at most, so a copy keeps all the others.
    """
    runs = index.known[_threes(words)] if len(words) > 2 else np.empty(0, np.uint64)
    places = np.flatnonzero(runs)
    runs = runs[places]
    for size, walks in index.walks.items():
        edits = index.allowed[walks.items[0, 0]]
        own, least, reach = places[runs & _bit(size) > 0], size - 2 - 3 * edits, size + edits - 2
        if len(own) < least:
            continue
        # The first and the last of every so many runs in a row must fit one window.
        low, high = own[:len(own) - least + 1], own[least - 1:]
        fits = high - low < reach
        if fits.any():
            begin, end = np.maximum(high[fits] - reach + 1, 0), low[fits] + 1
            length = end - begin
            yield size, np.unique(np.arange(length.sum()) + np.repeat(begin - (np.cumsum(length) - length), length))


def _sampled(words: np.ndarray, first: np.ndarray, index: ItemIndex) -> Iterator[np.ndarray]:
    """(text, item, word at which the item would begin) triples that share a sampled key."""
    for size, all_starts in _windows(words, index):
        walks = index.walks[size]
        for at in range(0, len(all_starts), WINDOWS):
            starts = all_starts[at:at + WINDOWS]
            keys = _keys(words, starts, size, walks.factors, walks.places)
            for own, wanted, items in zip(keys, walks.keys, walks.items):
                low, high = np.searchsorted(wanted, own), np.searchsorted(wanted, own, "right")
                count = high - low
                if not count.any():
                    continue
                hits = np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)
                place = np.repeat(starts, count)
                yield np.stack([np.searchsorted(first, place, "right") - 1, items[hits], place], axis=1)


def _candidates(words: np.ndarray, first: np.ndarray, index: ItemIndex) -> np.ndarray:
    """Distinct (text, item, word at which the item would begin) triples to confirm."""
    found = [np.empty((0, 3), np.int64), *_sampled(words, first, index)]
    for size, keys in _runs(words):
        if size not in index.pieces:
            continue
        wanted, begins = index.pieces[size]
        near = np.flatnonzero(index.seen[keys >> np.uint64(64 - _FILTER_BITS)])
        low, high = np.searchsorted(wanted, keys[near]), np.searchsorted(wanted, keys[near], "right")
        count = high - low
        hits = np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)
        place, piece = np.repeat(near, count), begins[hits]
        item = np.searchsorted(index.first, piece, "right") - 1
        text = np.searchsorted(first, place, "right") - 1
        found.append(np.stack([text, item, place - (piece - index.first[item])], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def find_items(texts: pa.Array, index: ItemIndex) -> list[list[dict]]:
    """Per text, the items it holds with the fewest edits and the word near which each begins."""
    vocabulary = [set(index.words[a:b].tolist()) for a, b in zip(index.first, index.first[1:])]
    result: list[list[dict]] = []
    for data, bounds in chunks(texts):
        words, first = _words(data, bounds)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        tried: dict[tuple[int, int], int] = {}
        for text, item, begin in _candidates(words, first, index).tolist():
            own = index.words[index.first[item]:index.first[item + 1]]
            allowed = index.allowed[item]
            if best.get((text, item), (1,))[0] == 0 or tried.get((text, item), -1) >= begin:
                continue
            # The window reaches further, so that it also serves the next few places.
            low = max(int(first[text]), begin - allowed)
            high = min(int(first[text + 1]), begin + len(own) + 2 * allowed)
            tried[text, item] = begin + allowed
            window = words[low:high]
            # Each different word that the window lacks costs an edit.
            if len(vocabulary[item].difference(window.tolist())) > allowed:
                continue
            edits = edit_distance_within(own, window)
            if edits <= allowed:
                best[text, item] = min(best.get((text, item), (edits, begin)), (edits, begin))
        found: list[list[dict]] = [[] for _ in range(len(bounds) - 1)]
        for (text, item), (edits, begin) in sorted(best.items()):
            found[text].append({"item_id": index.ids[item], "edits": edits,
                                "word": max(0, begin - int(first[text]))})
        result += found
    return result


def _plain(text: Column) -> Column:
    """Lower case, with a space for whatever is neither letter, mark nor digit beyond ASCII."""
    lower = F.lower(text)
    return F.when(F.octet_length(lower) > F.length(lower), F.regexp_replace(lower, r"[^\p{L}\p{M}\p{N}]+", " ")).otherwise(lower)


def _leaks(text: Column, index: ItemIndex, kind: str) -> Column:
    """The items of ``index`` that a text holds: an array of (``item_id``, ``edits``, ``word``)."""
    def find(texts: pa.Array) -> pa.Array:
        return pa.array(find_items(texts, index), pa.list_(pa.struct(
            [("item_id", pa.string()), ("edits", pa.int32()), ("word", pa.int64())])))

    found = F.arrow_udf(find, "array<struct<item_id:string,edits:int,word:bigint>>")
    return found(_plain(text)).cast(f"array<struct<item_id:{kind},edits:int,word:bigint>>")


def _blocks(benchmark: DataFrame, item: str, text: str, max_edits: float) -> Iterator[ItemIndex]:
    rows = (benchmark.select(F.col(f"`{item}`").cast("string"), _plain(F.col(f"`{text}`")))
            .where(F.col(f"`{text}`").isNotNull()).toLocalIterator())
    while block := list(islice(rows, BLOCK_ITEMS)):
        yield index_items([tuple(row) for row in block], max_edits)


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text",
               max_edits: float = MAX_EDITS) -> DataFrame:
    """One row for each text of ``docs`` and benchmark item that it holds.

    Returns ``key``, ``item_id``, ``edits`` and ``word`` (near which the passage begins). An item
    is held if some run of the text's words is within ``max_edits`` (below 1) times the item's words
    of it, counted as words inserted, deleted or replaced; case and punctuation don't count. Whole texts
    are searched. An unedited copy is always found; of copies of ``SHORT_ITEM`` words or more that have
    as many edits as allowed, about one in a hundred may be missed. NULL and empty texts hold nothing;
    NULL and wordless items are never held.
    Repeated rows and repeated items are reported one by one. The benchmark comes to the driver
    ``BLOCK_ITEMS`` items at a time, and each block is searched for in one pass over ``docs``.
    """
    kind = benchmark.select(F.col(f"`{item}`")).dtypes[0][1]
    found = None
    for index in _blocks(benchmark, item, item_text, max_edits):
        leaks = docs.select(F.col(f"`{key}`"), F.explode(_leaks(F.col(f"`{text}`"), index, kind))
                            .alias("leak")).select(F.col(f"`{key}`"), "leak.*")
        found = leaks if found is None else stored(found, "leaks").unionAll(leaks)
    return found if found is not None else docs.sparkSession.createDataFrame(
        [], docs.select(F.col(f"`{key}`")).schema).selectExpr(
        f"`{key}`", f"cast(null as {kind}) item_id", "cast(null as int) edits", "cast(null as bigint) word")


def drop_leaked(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                item_text: str = "text", max_edits: float = MAX_EDITS) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item (see ``find_leaks``), unchanged."""
    first = True
    for index in _blocks(benchmark, item, item_text, max_edits):
        docs = docs if first else stored(docs, "clean-documents")
        searched = packed(docs, leaks=_leaks(F.col(f"`{text}`"), index, "string"))
        docs, first = unpacked(searched.where(F.size("leaks") == 0), docs), False
    return docs
