"""Near duplicates found through sketches against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from drawlake.llm import minhash
from drawlake.llm.tables import stored

SCHEMA = "doc_id bigint, text string, digest string, row string, n string"


def shingles(text: str | None) -> frozenset:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return frozenset(tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


def expected(rows) -> list:
    sets = [(key, shingles(text)) for key, text, *_ in rows]
    component = list(range(len(rows)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b) and component[i] != component[j]:
                component = [component[j] if c == component[i] else c for c in component]
    smallest = {c: min((k for (k, _), own in zip(sets, component) if own == c and k is not None), default=None)
                for c in component}
    return sorted(((k, len(s), smallest[c], smallest[c] == k) for (k, s), c in zip(sets, component)), key=str)


def copies(seed: int, families: int, size: int) -> list[str]:
    """Made-up texts, each with copies of which more and more words are changed, and mixtures of two."""
    rng = random.Random(seed)
    found = []
    for _ in range(families):
        words = [str(rng.randrange(5000)) for _ in range(rng.choice([3, 7, 12, 60, 150]))]
        for n in range(size):
            copy = list(words)
            for _ in range(rng.randrange(1 + len(words) // 12 + n % 2)):
                copy[rng.randrange(len(copy))] = str(rng.randrange(5000))
            found.append(" ".join(copy))
    return found + [found[0] + " " + found[-1], found[0] + " " + found[0]]


def near_duplicates(spark, rows):
    docs = stored(spark.createDataFrame(rows, SCHEMA).coalesce(3), "test")
    found = minhash.near_duplicates(docs)
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    return sorted(map(tuple, found.collect()), key=str)


@pytest.mark.parametrize("group_shingles", [1 << 22, 500])
def test_matches_a_comparison_of_all_pairs(spark, monkeypatch, group_shingles):
    monkeypatch.setattr(minhash, "GROUP_SHINGLES", group_shingles)
    rows = [(1000 - i, text, "", "", "") for i, text in enumerate(copies(3, 12, 25))]
    found = near_duplicates(spark, rows)
    assert found == expected(rows) and 12 < sum(kept for *_, kept in found) < len(rows) - 100


def test_odd_texts(spark):
    long = " ".join(map(str, range(60_000)))
    texts = [None, "", " \n\t", "one", "ONE\x0b", "one two", "two one", "É é x", "é é x", "a b c", "A  B\nc", "a a a a a",
             "a a a", "x y z", long, long + " end", "漢字 🙂 ß " * 9, "漢字 🙂 ß " * 8]
    rows = [(i, t, None, "mine", "mine") for i, t in enumerate(texts)]
    rows += [rows[14], (9, "another text", None, "", ""), (None, "a b c", None, "", "")]
    assert near_duplicates(spark, rows) == expected(rows)
    assert near_duplicates(spark, []) == []


def test_sketches_of_similar_sets_agree_in_proportion():
    rng = np.random.default_rng(2)
    for size in (7, 40, 400):
        values = rng.integers(0, 2**64, (4000, size), dtype=np.uint64)
        part = size - size // 7
        first = np.arange(4001)
        whole = minhash.registers(values.ravel(), first * size)
        shared = minhash.registers(values[:, :part].ravel(), first * part)
        assert abs((whole == shared).mean() - part / size) < 0.01
        strangers = (whole[1:] == whole[:-1]).mean()
        assert abs(strangers - minhash.chance_collision(np.array([size]))[0]) < 1e-4


def test_shingles_follow_the_text():
    texts = ["a b c d", None, "b c d", "x"]
    (values, first), = minhash.shingle_sets(pa.array(texts))
    sets = [set(values[a:b].tolist()) for a, b in zip(first, first[1:])]
    assert [len(s) for s in sets] == [2, 0, 1, 1] and sets[2] < sets[0]
