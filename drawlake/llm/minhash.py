"""Near-duplicate texts by exact Jaccard similarity, found through HyperMinHash sketches.

A sketch deals the hashes of a text's shingles to registers and keeps of each register's smallest
hash only the number of leading zeros and the bits that follow them. Texts that agree in a band of
registers meet in a task. There the share of equal registers, corrected for chance collisions, says
which pairs are worth an exact comparison of their whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlake.llm.tables import place_of, stored, tasks_for
from drawlake.llm.text_arrays import SEPARATORS, chunks, hash_segments, per_text, segments
from drawlake.operators.components import connected_components
from drawlake.operators.joins import frequent_keys, join_lookup

SHINGLE_WORDS = 3
SIMILAR = 85  # percent
BAND = 5  # registers that must agree
BANDS = 24  # two texts of 85 % similarity miss all bands in fewer than one of a million cases
REGISTERS = BAND * BANDS
VALUE_BITS = 40
MANTISSA_BITS = 10
SLACK = 0.2  # five standard deviations of the estimated similarity
GROUP_SHINGLES = 1 << 22  # shingles compared in one task
ROWS_PER_TASK = 1 << 18

_IN_WORD = ~np.isin(np.arange(256), list(SEPARATORS))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_random = np.random.default_rng(13)
_FACTORS = _random.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)
#: The order in which an empty register looks for a filled one to copy.
_DONORS = np.stack([_random.permutation(REGISTERS) for _ in range(REGISTERS)])


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits, one to one."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
    return x ^ x >> np.uint64(31)


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct shingles of texts as sorted 64-bit hashes, with each text's first one.

    A-Z are lower-cased; words are runs of characters other than ASCII white space. A text of
    fewer than ``words`` words is one shingle, one without words none.
    """
    for data, bounds in chunks(texts):
        data = _LOWER[data]
        starts, ends, first = segments(_IN_WORD[data], bounds)
        hashes = _mixed(hash_segments(data, starts, ends))
        counts = np.diff(first)
        sizes = np.where(counts < words, np.minimum(counts, 1), counts - words + 1)
        text = np.repeat(np.arange(len(counts)), sizes)
        begin = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[text]
        shingles = np.zeros(len(text), np.uint64)
        for i in range(words):
            inside = begin + i < first[text + 1]
            shingles[inside] += hashes[begin[inside] + i] * _FACTORS[i]
        shingles = _mixed(shingles)
        order = np.lexsort((shingles, text))
        text, shingles = text[order], shingles[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
        yield shingles[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def registers(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The HyperMinHash sketch of every set: for each register, leading zeros and mantissa bits.

    A register that no shingle fell into copies another one, in an order of its own, so that small
    sets agree in as large a share of registers as they agree in shingles.
    """
    sets = np.repeat(np.arange(len(first) - 1), np.diff(first))
    register = (shingles >> np.uint64(VALUE_BITS)) * np.uint64(REGISTERS) >> np.uint64(64 - VALUE_BITS)
    smallest = np.full((len(first) - 1, REGISTERS), 1 << VALUE_BITS, np.int64)
    np.minimum.at(smallest, (sets, register.astype(np.int64)),
                  (shingles & np.uint64((1 << VALUE_BITS) - 1)).astype(np.int64))
    filled = smallest < 1 << VALUE_BITS
    row, column = np.nonzero(~filled & filled.any(axis=1)[:, None])
    for turn in range(REGISTERS):
        if not len(row):
            break
        donor = _DONORS[column, turn]
        found = filled[row, donor]
        smallest[row[found], column[found]] = smallest[row[found], donor[found]]
        row, column = row[~found], column[~found]
    # As a double, a number is stored as its highest bit's place and the bits after it.
    return ((smallest + 1).astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)).astype(np.uint16)


def chance_collision(size: np.ndarray) -> np.ndarray:
    """How often a register agrees between two unrelated sets of ``size`` shingles."""
    rate = np.maximum(size, 1)[:, None] / REGISTERS  # shingles to a register
    top = 0.5 ** np.arange(VALUE_BITS)  # each number of leading zeros is an octave of values below
    in_octave = np.exp(-rate * top) - np.exp(-2 * rate * top)
    agree = (rate / 2 * in_octave * top / 2**(MANTISSA_BITS + 1)).sum(axis=1)
    return agree / (1 - np.exp(-rate[:, 0])) ** 2  # of registers that hold something


def similar_links(values: np.ndarray, first: np.ndarray, sides: np.ndarray,
                  percent: int = SIMILAR) -> list[tuple[int, int]]:
    """Links that join all sets whose similarity is ``percent`` or more, directly or through others.

    Set 0, the likely centre of the group, is compared with all others and joins most of them. After
    that only sets in different classes are compared, so a dense group of near copies costs little
    more than one pass over it. If the sets have two ``sides``, only sets of different sides are compared.
    """
    sizes = np.diff(first)
    sketches, chance = registers(values, first), chance_collision(sizes)
    labels, open_ = np.arange(len(sizes)), np.ones(len(sizes), bool)
    _, place = np.unique(values, return_inverse=True)
    marked = np.zeros(len(values), bool)
    links = []

    def compare(own: int, others: np.ndarray) -> None:
        low, high = np.minimum(sizes[own], sizes[others]), np.maximum(sizes[own], sizes[others])
        others = others[100 * low >= percent * high]
        equal = (sketches[others] == sketches[own]).mean(axis=1)
        others = others[(equal - chance[own]) / (1 - chance[own]) >= percent / 100 - SLACK]
        if not len(others):
            return
        lengths = sizes[others]
        starts = np.cumsum(lengths) - lengths
        at = np.arange(lengths.sum()) + np.repeat(first[others] - starts, lengths)
        mine = place[first[own]:first[own + 1]]
        marked[mine] = True
        common = np.add.reduceat(marked[place[at]].astype(np.int64), starts)
        marked[mine] = False
        near = others[100 * common >= percent * (lengths + sizes[own] - common)]
        joined, one_each = np.unique(labels[near], return_index=True)
        links.extend((own, int(other)) for other in near[one_each])
        labels[np.isin(labels, joined)] = labels[own]

    compare(0, np.arange(1, len(sizes)))
    open_[0] = False
    in_largest = labels == np.bincount(labels).argmax()
    for own in np.argsort(in_largest, kind="stable").tolist():
        rest = np.flatnonzero(open_)
        if not len(rest) or (labels[rest] == labels[rest[0]]).all():
            break
        if open_[own]:
            open_[own] = False
            others = rest[labels[rest] != labels[own]]
            compare(own, others[sides[others] != sides[own]] if sides.any() else others)
    return links


_SKETCH = "struct<n:bigint,digest:binary,sketch:binary>"


def sketch(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Number of distinct shingles, a 128-bit digest of their set, and its registers."""
    def of(texts: pa.Array) -> pa.Array:
        sizes, digests, sketches = [], [], []
        for shingles, first in shingle_sets(texts, words):
            sizes.append(np.diff(first))
            sums = [per_text(_mixed(shingles ^ factor).view(np.int64), first) for factor in _FACTORS[-2:]]
            digests += map(bytes, np.stack(sums, axis=1).view(np.uint8))
            sketches += map(bytes, registers(shingles, first).view(np.uint8))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(sizes) if sizes else [], pa.int64()), pa.array(digests, pa.binary()),
             pa.array(sketches, pa.binary())], names=["n", "digest", "sketch"])

    return F.arrow_udf(of, _SKETCH)(text)


def _shingles(text: Column, words: int) -> Column:
    def of(texts: pa.Array) -> pa.Array:
        found = [(s, np.diff(first)) for s, first in shingle_sets(texts, words)]
        ends = np.cumsum(np.concatenate([[0], *[sizes for _, sizes in found]]))
        values = np.concatenate([np.empty(0, np.uint64), *[s for s, _ in found]])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))

    return F.arrow_udf(of, "array<bigint>")(text)


def _groups(sets: DataFrame) -> DataFrame:
    """Candidate groups (``center``, ``digest``, ``n``): sets that agree in a band, in one group at least.

    The groups of a band are named for the set that meets most others in all its bands, usually the
    original of a family of copies, so that the bands of a family fall together into few groups.
    """
    band = 2 * BAND  # bytes
    keys = F.array(*[F.xxhash64(F.lit(i), F.substring("sketch", i * band + 1, band)) for i in range(BANDS)])
    bands = stored(sets.select("digest", "n", F.explode(keys).alias("band")), "sketch-bands")
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(join_lookup(bands, shared, "band", frequent_keys(bands, "band")), "shared-bands")
    met = members.groupBy("digest").agg(F.sum("size").alias("met"))
    centers = (members.join(met, "digest").groupBy("band")
               .agg(F.max(F.struct("met", "digest"))["digest"].alias("center")))
    named = join_lookup(members, stored(centers, "band-centers"), "band", frequent_keys(members, "band"))
    return stored(named.select("center", "digest", "n").distinct(), "candidate-groups")


def _dealt(groups: DataFrame) -> DataFrame:
    """Cut groups into blocks that fit a task; every two blocks of a group, and its center, meet once."""
    blocks = groups.groupBy("center").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).cast("int").alias("blocks"))
    last, own = F.col("blocks") - 1, F.pmod(F.hash("digest"), F.col("blocks"))
    central = F.col("digest") == F.col("center")
    everywhere = F.flatten(F.transform(F.sequence(F.lit(0), last), lambda i: F.transform(
        F.sequence(i, last), lambda j: F.struct(i.alias("i"), j.alias("j"), F.lit(0).alias("side")))))
    meeting = F.transform(F.sequence(F.lit(0), last), lambda other: F.struct(
        F.least(own, other).alias("i"), F.greatest(own, other).alias("j"), (own > other).cast("int").alias("side")))
    return join_lookup(groups, blocks, "center", frequent_keys(groups, "center")).select(
        "center", "digest", central.alias("central"), F.explode(F.when(central, everywhere).otherwise(meeting)).alias("b")
        ).select("center", "digest", "central", "b.*")


def near_links(docs: DataFrame, sets: DataFrame, text: str, words: int, percent: int) -> DataFrame:
    """Links (``node``, ``via``) between the digests of similar sets, enough to join each class.

    ``sets`` names one row of ``docs`` for each distinct set, whose shingles are taken once more.
    """
    dealt = stored(_dealt(_groups(sets)), "candidate-blocks")
    wanted = sets.join(dealt.select("digest").distinct(), "digest").select("digest", F.col("row").alias("_row"))
    texts = docs.select(F.col(f"`{text}`").alias("text"), place_of(docs).alias("row"))
    shingles = stored(texts.join(wanted, F.col("row") == F.col("_row")).select(
        "digest", _shingles(F.col("text"), words).alias("shingles")), "shingle-sets")

    def link(group: pa.Table) -> pa.Table:
        group = group.sort_by([("central", "descending")])
        lists = group["shingles"].combine_chunks()
        first = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
        links = similar_links(lists.flatten().to_numpy().view(np.uint64), first, group["side"].to_numpy(), percent)
        names = group["digest"].to_pylist()
        return pa.table({"node": pa.array([names[n] for a, b in links for n in (a, b)], pa.binary()),
                         "via": pa.array([names[a] for a, _ in links for _ in (a, a)], pa.binary())})

    tasks = tasks_for(docs.sparkSession, dealt.count(), ROWS_PER_TASK)
    return (dealt.join(shingles, "digest").repartition(tasks, "center", "i", "j")
            .groupBy("center", "i", "j").applyInArrow(link, "node binary, via binary"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                    percent: int = SIMILAR) -> DataFrame:
    """(``key``, ``n_shingles``, ``component_id``, ``kept``) for every row of ``docs``, a stored table.

    Texts are linked if the shingles they share are ``percent`` or more of all they have.
    ``component_id`` is the smallest key reachable over links, the row's own included, and ``kept``
    says whether that is the row's own. NULL, empty and blank texts have no shingles and are linked
    with nothing. A NULL key never names a component of others and is kept only if its text has no
    keyed copy; repeated rows have equal results. Other columns are ignored.
    """
    rows = stored(docs.select(F.col(f"`{key}`").alias("id"), place_of(docs).alias("row"),
                              sketch(F.col(f"`{text}`"), words).alias("s")).select("id", "row", "s.*"), "sketches")
    sets = stored(rows.where("n > 0").groupBy("digest").agg(
        F.min("id").alias("first"), F.min("row").alias("row"), F.first("n").alias("n"),
        F.first("sketch").alias("sketch"), F.count(F.lit(1)).alias("copies")), "distinct-sets")
    links = stored(near_links(docs, sets, text, words, percent).distinct(), "similar-sets")
    classes = connected_components(links, "node", "via")
    found = sets.join(classes, F.col("digest") == F.col("node"), "left").where("copies > 1 or node is not null")
    found = stored(found.select("digest", "first", F.coalesce("component", "digest").alias("class")),
                   "near-classes")
    firsts = found.groupBy("class").agg(F.min("first").alias("first"))
    members = join_lookup(found.select("digest", "class"), firsts, "class", frequent_keys(found, "class"))
    component = F.coalesce("first", "id")
    return join_lookup(rows, stored(members, "class-members"), "digest", frequent_keys(rows, "digest"), "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), component.isNull()).alias("kept"))
