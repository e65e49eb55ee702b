"""Corpus operators against brute force, exact round trips and held-out accuracy, on small rows.

All texts, chat turns, credentials and web pages below are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from drawlake.llm import (chat_format, decontaminate, jobs, language_id, quality_rules, secret_scan,
                          sharding, simhash, source_mix, tables, url_filter, warc)
from drawlake.llm.tables import stored

DOCS = ("doc_id long, text string, lang string, source string, n_chars long, shard string, doc string, "
        "row string, size string, verdict string, leaks string")
WORDS = "the river keeps its old course under a bridge where nobody counts boats at night any more".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(90)) for _ in range(n))


def odd_texts() -> list[str | None]:
    return [None, "", " \t\n", "one", "two words", "é ü ß 漢字 🙂", prose(1, 40), prose(1, 40), prose(2, 40),
            prose(2, 39) + " end", "x" * 300_000, prose(3, 60_000), "a b c d e f " * 30, "same line\n" * 40,
            "line\r\n\r\nline\r\n", "#$%| & <>*", prose(4, 12) + "\n" + prose(4, 12)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with NULLs in every column, a repeated row, a repeated id and clashing column names."""
    rows = [(i, t, ["en", None][i % 2], ["a", "a", "a", "b", None][i % 5], i, *["mine"] * 6)
            for i, t in enumerate(odd_texts())]
    rows += [rows[6], (7, prose(9, 30), *rows[7][2:]), (None, prose(10, 30), *[None] * 9)]
    return stored(spark.createDataFrame(rows, DOCS).coalesce(3), "test-documents")


@pytest.fixture(scope="module")
def empty(spark):
    return stored(spark.createDataFrame([], DOCS), "test-no-documents")


def rows_of(df):
    return collections.Counter(map(tuple, df.collect()))


def test_shards_are_contiguous_gapless_and_balanced(docs, empty):
    rows = sharding.assign_shards(docs, 4).collect()
    assert len(rows) == docs.count() and sharding.assign_shards(empty, 4).count() == 0
    assert all(r.size == len((r.text or "").encode()) + 1 and r.doc == "mine" for r in rows if r.lang)
    for shard in {r.shard for r in rows}:
        slots = [r.slot for r in rows if r.shard == shard]
        assert sorted(slots) == list(range(len(slots)))
    even = stored(docs.sparkSession.range(999).selectExpr("id doc_id", "repeat('a', int(id % 7)) text"), "even")
    sizes = [r.s for r in sharding.assign_shards(even, 4).groupBy("shard").agg(F.sum("size").alias("s")).collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 14


def test_rows_are_found_again_when_files_are_split_anew(spark, docs, scratch, monkeypatch):
    setting, sizes = "spark.sql.files.maxPartitionBytes", itertools.cycle(["40k", "128m"])
    before, want, kept = spark.conf.get(setting), rows_of(docs), rows_of(simhash.keep_one_each(docs))
    contents = {hashlib.sha256((text or "").encode()).hexdigest() for _, text, *_ in want}

    def split_anew(df, purpose):
        table = stored(df, purpose)
        spark.conf.set(setting, next(sizes))
        return table

    for module in (tables, sharding, simhash, source_mix, secret_scan, warc):
        monkeypatch.setattr(module, "stored", split_anew)
    try:
        for nth in range(2):
            sharded = sharding.assign_shards(docs, 4)
            assert rows_of(sharded.select("doc_id", "text")) == rows_of(docs.select("doc_id", "text"))
            assert rows_of(source_mix.mixed(docs)) == want
            assert rows_of(simhash.keep_one_each(docs)) == kept
            assert {r.blob for r in secret_scan.find_secrets(docs).collect()} == contents
            archive = f"file://{scratch}/split-anew-{nth}"
            warc.write_pages(docs, archive, "doc_id", "source", "text")
            whole = warc.read_warc(spark, archive).where("record_type = 'response'").collect()
            assert {r.payload_digest.partition(":")[2] for r in whole} == contents
            next(sizes)
    finally:
        spark.conf.set(setting, before)


def repetition_by_hand(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = collections.Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(covered))


def test_repetition_counts_match_brute_force(docs, empty):
    for row in docs.select("text", quality_rules.repetition(F.col("text")).alias("m")).collect():
        assert tuple(row.m)[:5] == repetition_by_hand(row.text)
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and not rows_of(kept) - rows_of(docs)
    texts = [r.text for r in kept.collect()]
    assert prose(2, 40) in texts and texts.count(prose(1, 40)) == 3 and "a b c d e f " * 30 not in texts
    assert quality_rules.keep_good(empty).count() == 0


def test_texts_strewn_with_symbols_are_rejected(spark):
    clean = prose(5, 50)
    texts = [clean, clean + " 5% & more", clean.replace("e", "e%%*"), clean + " #" * 9]  # garbled for the test
    kept = quality_rules.keep_good(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {r.text for r in kept.collect()} == set(texts[:2])


@pytest.mark.parametrize("n", range(1, 11))
def test_a_short_text_can_be_alone_in_its_table(spark, n):
    for text in (prose(n, n), "a " * n):
        alone = spark.createDataFrame([(text,)], "text string").coalesce(1)
        assert tuple(alone.select(quality_rules.repetition(F.col("text")).alias("m")).first().m)[:5] == (
            repetition_by_hand(text))


def fingerprint_by_hand(text: str | None) -> int:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_by_hand(keys: list[int], ids: list) -> dict[int, object]:
    label = {k: k for k in keys}

    def top(k):
        while label[k] != k:
            k = label[k]
        return k

    for a in label:
        for b in label:
            if (a ^ b).bit_count() <= 3:
                label[max(top(a), top(b))] = min(top(a), top(b))
    first = collections.defaultdict(list)
    for k, i in zip(keys, ids):
        first[top(k)] += [i] * (i is not None)
    return {k: min(first[top(k)], default=None) for k in label}


def test_near_duplicates_match_brute_force(docs, empty):
    texts = {i: t for i, t in docs.select("doc_id", "text").collect() if i != 7}
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count() and simhash.near_duplicates(empty).count() == 0
    assert all(int(r.fingerprint, 16) == fingerprint_by_hand(texts[r.doc_id]) for r in found if r.doc_id in texts)
    want = components_by_hand([int(r.fingerprint, 16) for r in found], [r.doc_id for r in found])
    assert all(r.component_id == want[int(r.fingerprint, 16)] for r in found)
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns and not rows_of(kept) - rows_of(docs)
    assert kept.count() == len({(r.component_id, r.fingerprint if r.component_id is None else 0) for r in found})
    assert simhash.keep_one_each(empty).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_trie_join_finds_every_link(seed):
    import numpy as np
    rng, keys = random.Random(seed), set()
    for _ in range(12):
        base = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 30)):
            keys.add(base ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5))) & (2**64 - 1))
    keys = sorted(keys)
    want = components_by_hand(keys, keys)
    labels = simhash.linked_classes(np.array(keys, np.uint64), 3, 0)
    assert [keys[i] for i in labels] == [want[k] for k in keys]


def test_leaks_are_found_with_edits_and_clean_texts_stay(spark, docs, empty):
    rng = random.Random(5)
    items = [(i, prose(100 + i, 20 + i)) for i in range(30)] + [(98, None), (99, "")]
    rows = []
    for i, text in items[:30]:
        words = text.upper().split()
        words[rng.randrange(len(words))] = "changed"
        del words[rng.randrange(len(words))]
        rows.append((i, prose(200 + i, 50) + "\n" + ", ".join(words) + ". " + prose(300 + i, 50)))
        rows.append((1000 + i, prose(400 + i, 120)))
    bench = spark.createDataFrame(items, "item_id long, text string")
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontaminate.find_leaks(corpus, bench).collect()}
    assert set(found) == {(i, i) for i in range(30)} and set(found.values()) <= {1, 2}
    clean = {r.doc_id for r in decontaminate.drop_leaked(corpus, bench).collect()}
    assert clean == {i for i, _ in rows} - {d for d, _ in found}
    assert rows_of(decontaminate.drop_leaked(docs, bench)) == rows_of(docs)
    for nothing in (decontaminate.find_leaks(empty, bench), decontaminate.find_leaks(docs, bench.limit(0))):
        assert nothing.columns == ["doc_id", "item_id", "edits", "word"] and nothing.count() == 0


def edits_by_hand(item: list[str], text: list[str]) -> int:
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        last, row = row, [i]
        for j, other in enumerate(text):
            row.append(min(last[j] + (word != other), last[j + 1] + 1, row[j] + 1))
    return min(row)


def test_every_leak_is_found_whatever_its_length(spark):
    rng = random.Random(6)
    items = {i: prose(500 + i, 1 + i % 20) for i in range(60)} | {60: prose(560, 59)}
    texts = {}
    for i, item in items.items():
        for share in (0, 0.1, 0.2):
            words = item.split()
            for _ in range(int(share * len(words))):
                at = rng.randrange(len(words))
                words[at:at + rng.randrange(2)] = rng.choice([[], ["changed"]])
            texts[len(texts)] = " ".join([prose(600 + i, rng.randrange(9)), *words, prose(700 + i, 5)])
    found = decontaminate.find_leaks(spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
                                     spark.createDataFrame(list(items.items()), "item_id long, text string"))
    want = {(d, i): edits for d, text in texts.items() for i, item in items.items()
            if (edits := edits_by_hand(item.split(), text.split())) <= len(item.split()) // 5}
    assert len(want) >= len(texts) and {(r.doc_id, r.item_id): r.edits for r in found.collect()} == want


def test_sources_keep_less_than_one_block_from_their_share(spark, docs, empty):
    weights = {"a": 5, "b": 2, "c": 1}
    rows = [(i, "x" * 9, s) for s, n in (("a", 1000), ("b", 400), ("c", 207)) for i in range(n)]
    table = stored(spark.createDataFrame(rows, "doc_id long, text string, source string"), "sources")
    slots = source_mix.mix_slots(table, weights, block_bytes=20).groupBy("slot", "source").count().collect()
    order = [r.source for r in sorted(slots)]
    assert [r.slot for r in sorted(slots)] == list(range(len(slots))) and sum(r["count"] for r in slots) == 1607
    count = collections.Counter()
    for slot, source in enumerate(order[:800], 1):
        count[source] += 1
        assert all(abs(count[s] - slot * w / 8) < 1 for s, w in weights.items())
    assert rows_of(source_mix.mixed(docs)) == rows_of(docs) and source_mix.mixed(empty).count() == 0


def secrets_by_hand(text: str | None) -> list:
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = []
    for nth, (pattern, group, least) in enumerate(
            ((assign, 2, 8), ("AKIA[A-Z0-9]+", 0, 16), ("[0-9a-f]+", 0, 32))):
        found += [(m.start(), nth, m.end()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return sorted(found)


def test_secrets_match_brute_force_and_stay_in_the_ledger(spark, docs, empty, scratch):
    hexes = hashlib.sha256(b"made up").hexdigest()
    texts = odd_texts() + [f"é PassWord = '{hexes}' x", "secret=token: abcdefghij", "token:short", hexes * 3,
                           "AKIA" + "Q7" * 8 + " AKIA7", f"🙂api_key={hexes[:9]} {hexes}", "AKIAAKIA" + "X" * 9]
    rows = stored(spark.createDataFrame([(i, t) for i, t in enumerate(texts * 2)], "doc_id long, text string"), "v")
    kinds, ledger = [r.kind for r in secret_scan.RULES], os.path.join(scratch, "ledger")
    for _ in range(2):
        for r in secret_scan.find_secrets(rows, ledger=ledger).collect():
            assert [(s.start, kinds.index(s.kind), s.end) for s in r.secrets] == secrets_by_hand(
                texts[r.doc_id % len(texts)])
        scanned = spark.read.parquet(ledger)  # the second run scans nothing
        assert scanned.count() == len({t or "" for t in texts}) * len(kinds)
    newer = (secret_scan.Rule("hex", 2, "[0-9a-f]{64,}"), *secret_scan.RULES[:2])
    secret_scan.find_secrets(rows, ledger=ledger, rules=newer).collect()
    assert spark.read.parquet(ledger).count() == len({t or "" for t in texts}) * (len(kinds) + 1)
    assert secret_scan.find_secrets(docs).count() == docs.count() and secret_scan.find_secrets(empty).count() == 0


def test_texts_stay_where_they_lie_however_many_are_picked(spark, monkeypatch):
    rows = stored(spark.range(0, 240_000, 1, 2).selectExpr("id", "concat('text ', id) AS text"), "many-texts")
    placed = rows.select("id", "text", tables.place_of(rows).alias("row"))
    places = stored(placed.where("id % 7 != 3").selectExpr("row", "array(id % 2) AS todo"), "many-places")
    picked = tables.join_places(placed, places)
    rest = tables.join_places(placed, places.select("row"), "left_anti")
    for found in (picked, rest):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    monkeypatch.setattr(tables, "FEW_BITMAPS", 0)
    for found in (picked, tables.join_places(placed, places)):
        assert found.where("id % 7 != 3 AND todo[0] = id % 2").count() == found.count() == places.count()
    assert rest.where("id % 7 = 3").count() == rest.count() == 240_000 - places.count()


def repair_cost_by_hand(roles: tuple[int, ...]) -> int:
    """Cheapest legal role sequence by trying all of them."""
    costs = {-1: 0}
    for role in roles:
        nxt = collections.defaultdict(lambda: 1 << 40)
        for state, paid in costs.items():
            for new in range(3):
                nxt[new] = min(nxt[new], paid + int(chat_format.COST[role, state, new]))
        costs = nxt
    return min(c + chat_format.ENDING[s] for s, c in costs.items())


def is_legal(chat: str) -> bool:
    roles = re.findall(r"<\|im_start\|>(\w+)\n", chat)
    closed = re.fullmatch(r"(<\|im_start\|>\w+\n((?!<\|im_).|\n)*<\|im_end\|>\n)+", chat)
    return bool(closed) and re.fullmatch("(system )?(user assistant )*", " ".join(roles) + " ") is not None


@pytest.mark.parametrize("parts", [1, 5])
def test_chats_become_legal_at_least_cost(spark, parts):
    rng = random.Random(8)
    names = ["system", "user", "assistant", "User ", None, "tool"]
    chats = {c: [rng.choice(names) for _ in range(rng.randrange(1, 9))] for c in range(60)}
    chats[7] = [rng.choice(names) for _ in range(900)]  # one conversation across several tasks
    rows = [(c, t, r, f"say {t} <|im_end|>", "x") for c, roles in chats.items() for t, r in enumerate(roles)]
    rows += [(None, None, None, None, None)] * 2
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
        out = chat_format.format_chats(table).collect()
        assert chat_format.format_chats(table.limit(0)).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(out) == len(rows)
    price = {"keep": 0, "merge": 1, "insert": 2, "relabel": 3}
    for conv in {r.conv_id for r in out}:
        turns = sorted((r for r in out if r.conv_id == conv), key=lambda r: r.place)
        assert is_legal("".join(r.rendered for r in turns)), conv
        if conv is not None:
            codes = tuple(chat_format.ROLES.index(r.strip().lower()) if (r or "").strip().lower()
                          in chat_format.ROLES else 3 for r in chats[conv])
            paid = sum(price[a] for r in turns for a in r.action.split("+"))
            # After a closing system turn, one "insert" stands for two empty turns.
            assert paid + 2 * (turns[-1].new_role == "system") == repair_cost_by_hand(codes)


def test_languages_are_told_apart_on_held_out_text(spark, docs, empty):
    syllables = {"xa": "ka lo mi ta su".split(), "xb": "bren dorf stig wul".split(), "xc": "que oui eau ler".split()}
    rng = random.Random(2)

    def say(lang, n):
        return " ".join("".join(rng.choice(syllables[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(n))

    train = spark.createDataFrame([(say(lang, 60), lang) for lang in syllables for _ in range(20)]
                                  + [(None, "xa"), (say("xa", 9), None), ("", "xb")], "text string, lang string")
    model = language_id.learn_languages(train)
    held = [(say(lang, n), lang) for lang in syllables for n in (4, 30, 3000)] + [(None, "und"), ("12 !", "und")]
    found = (spark.createDataFrame(held, "text string, want string")
             .select("want", language_id.identify_language(F.col("text"), model).alias("f")).collect())
    assert all(r.f.lang == r.want and 0 <= r.f.score <= 1 for r in found)
    unknown = language_id.learn_languages(empty)
    judged = docs.select(language_id.identify_language(F.col("text"), unknown)["lang"].alias("l"))
    assert {r.l for r in judged.collect()} == {"und"}
    assert docs.select(language_id.identify_language(F.col("text"), model)).count() == docs.count()


def test_url_rules_match_brute_force(spark):
    rules = dict(jobs.URL_RULES) | {"bad.org": "block", "a.com/x": "block"}
    urls = [None, "", "no scheme", "http://", "https://WWW.Example.com/en/1?q=/fr/", "http://x.example.com/en/",
            "http://example.com/EN/", "http://com", "http://com/", "ftp://a.b.NET/es/1#t", "http://notnet/es/", "://net/fr/",
            "http://a.com/xy", "http://bad.org", "http://sub.bad.org?x", "http://a..com//", "http://" + "a." * 5000 + "com/" + "p" * 9999]

    def by_hand(url):
        at = (url or "").find("://")
        rest = url[at + 3:] if at >= 0 else ""
        host = re.match("[^/?#]*", rest)[0].lower()
        path = re.match("[^?#]*", rest[len(host):])[0]
        fits = [r for r in rules if (host == r.partition("/")[0] or host.endswith("." + r.partition("/")[0]))
                and path.startswith("".join(r.partition("/")[1:])) and host]
        best = max(fits, key=len, default=None)
        return host, path, best, rules.get(best, "allow")

    pages = spark.createDataFrame([(u, "mine") for u in urls * 2], "url string, rule string")
    out = url_filter.judge_urls(pages, rules.items()).collect()
    assert len(out) == 2 * len(urls)
    assert all((r.host, r.path, r.rule, r.verdict) == by_hand(r.url) for r in out)
    assert url_filter.judge_urls(pages.limit(0), []).count() == 0


def test_equal_digests_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda data: len(data))
    (tmp_path / "rules").write_bytes(url_filter.DigestArray.packed([("aa/", "block"), ("bb/", "allow")]))
    array = url_filter.DigestArray(str(tmp_path / "rules"))
    found = array.find([b"aa/", b"bb/", b"cc/", b"a"])
    assert [array.verdicts[i] if i >= 0 else None for i in found] == [1, 0, None, None]


def test_archives_give_back_every_page(spark, scratch):
    long = "<p>é\r\n\r\nWARC/1.1\r\n" * 9000
    html = [None, "", "short", "short", long, long, long, "y" * 100, "y" * 100, "z" * 99, "z" * 99]
    rows = [(50 - i, [None, "http://a/b c\r\nX: 1"][i % 2], h, "mine") for i, h in enumerate(html)]
    rows += [rows[4], (None, None, long, None), (None, None, "other", None)]
    pages = stored(spark.createDataFrame(rows, "page_id long, url string, html string, key string").coalesce(2), "pages")
    path = f"file://{scratch}/archive"
    warc.write_pages(pages, path)
    out = warc.read_warc(spark, path).withColumn("key", warc.key_of(F.col("record_id"))).collect()
    assert len(out) == len(rows)
    whole = [(r.key, r.payload) for r in out if r.record_type == "response"]
    assert len([p for _, p in whole if p == long.encode()]) == 1 and ("44", long.encode()) in whole
    assert {r.refers_to for r in out if r.record_type == "revisit"} == {"<urn:page:44>", "<urn:page:42>"}
    for r in out:
        assert r.payload is None or hashlib.sha256(r.payload).hexdigest() == r.payload_digest.partition(":")[2]
    want = collections.Counter(hashlib.sha256((h or "").encode()).hexdigest() for _, _, h, _ in rows)
    assert collections.Counter(r.payload_digest.partition(":")[2] for r in out) == want
    revisits = warc.read_warc(spark, path, payload=False).where("record_type = 'revisit'")
    assert revisits.count() == 5
    warc.write_pages(pages.limit(0), f"{path}-none")
    assert warc.read_warc(spark, f"{path}-none").count() == 0


def test_pipeline_keeps_clean_documents(spark, scratch):
    import corpus_pipeline
    item = prose(50, 30)
    texts = [prose(i, 80) for i in range(40)] + [prose(3, 80)] * 5 + ["spam spam spam " * 40, None, "", item + prose(60, 30)]
    table = spark.createDataFrame([(i, t, "en", f"s{i % 3}", 1) for i, t in enumerate(texts)],
                                  "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        os.path.join(scratch, "benchmark.parquet"))
    out = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(r.doc_id for r in out) == list(range(40))
    assert {r.shard for r in out} == set(range(8))
