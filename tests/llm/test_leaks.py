"""Leaked items of every length and many that begin alike. All texts are made up for the test."""

from __future__ import annotations

import random
import time

import pyarrow as pa
import pytest

from drawlake.llm import decontaminate

WORDS = [f"word{i}" for i in range(20_000)]


def edited(words: list[str], edits: int, rng: random.Random) -> list[str]:
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at:at + rng.randrange(2)] = rng.choice([[], [rng.choice(WORDS)]]) if len(words) > 1 else words[:1]
    return words


@pytest.mark.parametrize("share", [0, 0.1, 0.2])
def test_leaks_of_any_length_are_found(share):
    rng = random.Random(8)
    items = {i: rng.choices(WORDS, k=1 + i % 60) for i in range(900)}
    index = decontaminate.index_items([(i, " ".join(w)) for i, w in items.items()], 0.2)
    texts = [" ".join(rng.choices(WORDS, k=30) + edited(w, int(share * len(w)), rng) + rng.choices(WORDS, k=30))
             for w in items.values()]
    found = [{f["item_id"] for f in own} for own in decontaminate.find_items(pa.array(texts), index)]
    missed = [i for i, own in enumerate(found) if i not in own]
    assert len(missed) <= share * 0.05 * len(items), missed
    # Items of a single word also occur by chance; longer ones don't.
    assert all(len(items[i]) < 3 for n, own in enumerate(found) for i in own - {n})


def test_items_that_begin_alike_cost_no_more():
    rng = random.Random(9)
    common = "which of the following".split()
    text = pa.array([" ".join(w for _ in range(1000) for w in [*common, *rng.choices(WORDS, k=30)])])
    seconds = {}
    for begin in ([], common):
        items = [(i, " ".join([*begin, *rng.choices(WORDS, k=rng.randrange(10, 50))])) for i in range(2000)]
        index = decontaminate.index_items(items, 0.2)
        start = time.process_time()
        assert decontaminate.find_items(text, index) == [[]]
        seconds[bool(begin)] = time.process_time() - start
    assert seconds[True] < 2 * seconds[False] + 0.5


def test_typographic_punctuation_hides_nothing(spark):
    item = "seven grey geese crossed over"
    texts = [f"He wrote “{item}” there.", f"«{item}»—and left", f"‘{item.replace(' ', ' … ')}’", "नदी का पानी ठंडा है”।"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (2, "“नदी का पानी ठंडा है”")], "item_id long, text string")
    found = decontaminate.find_leaks(docs, bench).select("doc_id", "item_id", "edits").collect()
    assert sorted(map(tuple, found)) == [(0, 1, 0), (1, 1, 0), (2, 1, 0), (3, 2, 0)]
