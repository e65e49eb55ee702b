"""Languages of many letters, page keys of any text, storage locations and weights by size.

All texts and pages are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from drawlake.llm import language_id, source_mix, warc
from drawlake.llm.tables import stored


def phrases(reference: list[int], symbols: list[int]) -> int:
    """Greedy longest phrases by plain search; one that the reference lacks counts twice."""
    known = {tuple(reference[a:b]) for a in range(len(reference)) for b in range(a + 1, len(reference) + 1)}
    count = at = 0
    while at < len(symbols):
        end = at + 1
        while end < len(symbols) and tuple(symbols[at:end + 1]) in known:
            end += 1
        count, at = count + (1 if symbols[at] in reference else 2), end
    return count


def test_phrases_match_a_plain_search():
    rng = random.Random(5)
    for _ in range(40):
        reference = [rng.randrange(3, 9) for _ in range(50)]
        texts = [[rng.choice([0, 1, *range(3, 12)]) for _ in range(60)] for _ in range(4)]
        lanes = np.array([t + [language_id._PAD] * 3 for t in texts], np.int32).T
        found = language_id._phrases(language_id._parser(reference, 12), lanes)
        assert found.tolist() == [phrases(reference, t) for t in texts]


@pytest.mark.parametrize("letters", [30, 2000])
def test_short_texts_in_large_alphabets_are_told_apart(spark, letters):
    rng = random.Random(letters)
    alphabets = [[chr(0x4E00 + k * letters + i) for i in range(letters)] for k in range(6)]

    def text(k: int, n: int) -> str:
        return "".join(rng.choices(alphabets[k], k=n))

    rows = [(text(k, 250), f"l{k}") for k in range(6) for _ in range(100)]
    model = language_id.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    short = spark.createDataFrame([(text(k, 10), f"l{k}") for k in range(6) for _ in range(50)], "text string, lang string")
    found = short.select("lang", language_id.identify_language(F.col("text"), model)["lang"].alias("found")).collect()
    assert sum(r.lang == r.found for r in found) >= 0.95 * len(found)


def test_pages_keep_keys_of_any_text(spark, scratch):
    keys = ["a b", "a%20b", "100%", "<x>", "ü/漢字?#", "a+b", " ", "line\nbreak"]
    rows = [(k, f"http://example.com/{i}?q=%20", "same page " * 20) for i, k in enumerate(keys)]
    pages = stored(spark.createDataFrame(rows, "page_id string, url string, html string"), "test")
    warc.write_pages(pages, f"{scratch}/archive")
    found = warc.read_warc(spark, f"{scratch}/archive").select(
        warc.key_of(F.col("record_id")).alias("key"), warc.key_of(F.col("refers_to")).alias("first"), "target_uri").collect()
    assert {(r.key, r.target_uri) for r in found} == {r[:2] for r in rows}
    assert Counter(r.first for r in found) == {None: 1, min(keys): len(keys) - 1}


def test_locations_follow_the_cluster(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    try:
        conf.set("fs.defaultFS", "s3a://lake/")
        assert warc.qualified(spark, "/archive/2024") == "s3a://lake/archive/2024"
        assert warc.qualified(spark, "file:/archive") == "file:/archive"
    finally:
        conf.set("fs.defaultFS", before)
    assert warc.qualified(spark, "/archive") == "file:/archive"
    assert warc.storage_uri("s3a://lake/archive") == warc.storage_uri("s3n://lake/archive") == "s3://lake/archive"


def test_sources_of_all_sizes_last_to_the_end(spark):
    sizes = {"large": 4000, "medium": 1000, "small": 250}
    rows = [(name, "x" * 9) for name, n in sizes.items() for _ in range(n)]
    docs = stored(spark.createDataFrame(rows, "source string, text string").coalesce(1), "test")
    slots = source_mix.mix_slots(docs, block_bytes=10).select("source", "slot").collect()
    last = {name: max(r.slot for r in slots if r.source == name) for name in sizes}
    assert len({r.slot for r in slots}) == len(slots) == sum(sizes.values())
    assert min(last.values()) > 0.97 * len(slots)
    for cut in range(0, int(0.97 * len(slots)), 250):
        counts = Counter(r.source for r in slots if r.slot < cut)
        assert all(abs(counts[n] - cut * size / len(slots)) < 1 + 0.01 * cut for n, size in sizes.items())
