"""The Merkle manifest against a plain recursive one."""

from __future__ import annotations

import hashlib

import pytest

from drawlake.llm.manifest import build_manifest, verify
from drawlake.llm.tables import stored

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, digest int, lo string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of ``nodes`` and, for each, the digests before and after it on every level."""
    if len(nodes) < 2:
        return nodes[0], [[]]
    runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
    root, above = tree([sha("".join(r)) for r in runs])
    return root, [[("".join(r[:i]), "".join(r[i + 1:]))] + above[n] for n, r in enumerate(runs) for i in range(len(r))]


def expected(rows, now) -> set:
    """``now`` gives the present content of a row, or None for a row that is gone."""
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    groups = {v: sorted((r for r in rows if r[2] == v), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
              for v in langs}
    trees = {v: tree([leaf(r) for r in groups[v]]) for v in langs}
    root, tops = tree([trees[v][0] for v in langs])
    found = []
    for v, top in zip(langs, tops):
        for r, own in zip(groups[v], trees[v][1]):
            path, folded = own + top, now(r) and leaf(now(r))
            for before, after in path if folded else ():
                folded = sha(before + folded + after)
            found.append((r[0], leaf(r), trees[v][0], root, sha("".join(b + a for b, a in path)), folded,
                          folded == root))
    return sorted(found, key=str)


def documents(sizes: dict) -> list[tuple]:
    rows, n = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            n += 1
            text = (None, "", "Größe A", f"Text {n}\n")[n % 4]
            rows.append((1000 - n, None if n % 5 else "web", lang, n, text, n, "x"))
    return rows


@pytest.mark.parametrize("sizes", [
    {"en": 1}, {"en": 8}, {"en": 9}, {"en": 70, None: 1, "": 2, "de": 64, "\U0001F600": 3, "￮": 17},
    {f"l{i}": 1 + i % 3 for i in range(11)}])
def test_matches_a_plain_tree_and_finds_altered_rows(spark, sizes):
    rows = documents(sizes)
    docs = stored(spark.createDataFrame(rows, SCHEMA), "test")

    def now(row):
        return (*row[:4], "altered", *row[5:]) if row[0] % 3 == 0 else row

    found = verify(build_manifest(docs), spark.createDataFrame([now(r) for r in rows], SCHEMA))
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, now)


def test_repeated_and_missing_rows(spark):
    twice, other, null = (7, "a", "en", 1, "x", 0, ""), (7, "b", "en", 1, "y", 0, ""), (None, None, None, None, None, 0, "")
    gone = (9, "a", "en", 2, "z", 0, "")
    rows = [twice, twice, other, null, null, gone]
    docs = stored(spark.createDataFrame(rows, SCHEMA), "test")
    found = verify(build_manifest(docs), spark.createDataFrame([r for r in rows if r != gone], SCHEMA))
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, lambda r: None if r == gone else r)


def test_empty_table(spark):
    docs = stored(spark.createDataFrame([], SCHEMA), "test")
    manifest = build_manifest(docs)
    assert manifest.root is None and verify(manifest, docs).collect() == []
