"""Judges URLs by a large list of host and path rules kept as a sorted digest array."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drawlake.llm.tables import packed, unpacked
from drawlake.session import new_work_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
VERDICTS = ("allow", "block")
_WRITE_BYTES = 1 << 24


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased;
    empty for NULL and for text without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is no host."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


class DigestArray:
    """Rules in one file: their number, sorted 64-bit XXH64 keys, verdicts, text bounds, texts."""

    @staticmethod
    def packed(rules: Iterable[tuple[str, str]]) -> bytes:
        texts = sorted({_normal(rule): VERDICTS.index(verdict) for rule, verdict in rules}.items(),
                       key=lambda r: (xxhash.xxh64_intdigest(r[0].encode()), r[0]))
        data = [rule.encode() for rule, _ in texts]
        ends = np.cumsum([0, *map(len, data)], dtype=np.int64)
        keys = np.array([xxhash.xxh64_intdigest(d) for d in data], np.uint64)
        verdicts = np.array([v for _, v in texts], np.int64)
        return np.int64(len(data)).tobytes() + b"".join(
            [keys.tobytes(), verdicts.tobytes(), ends.tobytes(), *data])

    def __init__(self, path: str):
        words = np.memmap(path, np.int64, "r", shape=1)
        n = int(words[0])
        self.keys = np.memmap(path, np.uint64, "r", 8, n) if n else np.empty(0, np.uint64)
        self.verdicts = np.memmap(path, np.int64, "r", 8 + 8 * n, n) if n else np.empty(0, np.int64)
        self.ends = np.memmap(path, np.int64, "r", 8 + 16 * n, n + 1)
        self.texts = np.memmap(path, np.uint8, "r", 16 + 24 * n) if int(self.ends[-1]) else b""

    def find(self, wanted: list[bytes]) -> np.ndarray:
        """The rule equal to each text, or -1. Equal keys are told apart by the stored texts."""
        keys = np.fromiter(map(xxhash.xxh64_intdigest, wanted), np.uint64, len(wanted))
        at = np.searchsorted(self.keys, keys)
        found = np.full(len(wanted), -1)
        for i in np.flatnonzero(at < len(self.keys)):
            rule = int(at[i])
            while rule < len(self.keys) and self.keys[rule] == keys[i]:
                if bytes(self.texts[self.ends[rule]:self.ends[rule + 1]]) == wanted[i]:
                    found[i] = rule
                    break
                rule += 1
        return found


def _normal(rule: str) -> str:
    host, slash, path = rule.partition("/")
    return host.translate(str.maketrans(UPPER, LOWER)) + slash + path


def _share(spark: SparkSession, data: bytes) -> str:
    """Put ``data`` in a file that Spark copies to every executor; returns the file's name."""
    name = f"url-rules-{uuid.uuid4().hex}.bin"  # Spark takes a file name only once
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{new_work_dir(spark, 'url-rules')}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    for at in range(0, len(data), _WRITE_BYTES):
        out.write(bytearray(data[at:at + _WRITE_BYTES]))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url",
               default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; columns of these names give way.

    A rule is (``host/path``, ``allow`` or ``block``). It fits its host and all subdomains, where
    the URL's path starts with the rule's. The longest fitting rule decides, then the one with the
    longer host; without one ``rule`` is NULL and the verdict ``default``. A rule given twice
    counts as last given. NULL URLs and those without ``://`` have an empty host and path, which no
    rule fits. Repeated rows are judged alike.

    Executors memory-map one sorted array of digests, so a list of many millions of rules costs
    each machine its file once. It is built on the driver and takes about 25 bytes a rule beside
    the text.
    """
    rules = [(_normal(rule), verdict) for rule, verdict in rules]
    name = _share(pages.sparkSession, DigestArray.packed(rules))
    labels = sorted({rule.partition("/")[0].count(".") + 1 for rule, _ in rules})
    lengths = sorted({len(rule) - len(rule.partition("/")[0]) for rule, _ in rules})

    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        array = DigestArray(SparkFiles.get(name))
        wanted, owner, sizes = [], [], []
        for i, (host, path) in enumerate(zip(hosts.to_pylist(), paths.to_pylist())):
            parts = host.rsplit(".", labels[-1]) if host and labels else []
            for n in labels:
                if n > len(parts):
                    break
                suffix = ".".join(parts[-n:])
                for length in lengths:
                    if length > len(path):
                        break
                    wanted.append((suffix + path[:length]).encode())
                    owner.append(i)
                    sizes.append((len(suffix) + length, len(suffix)))
        best: dict[int, tuple] = {}
        found = array.find(wanted)
        for at in np.flatnonzero(found >= 0).tolist():
            best[owner[at]] = max(best.get(owner[at], ((0, 0),)), (sizes[at], wanted[at], int(found[at])))
        result = [{"rule": best[i][1].decode(), "verdict": VERDICTS[array.verdicts[best[i][2]]]}
                  if i in best else {"rule": None, "verdict": default} for i in range(len(hosts))]
        return pa.array(result, pa.struct([("rule", pa.string()), ("verdict", pa.string())]))

    judged = F.arrow_udf(judge, "struct<rule:string,verdict:string>")
    link = F.col("doc").getField(url)
    parsed = packed(pages).withColumns({"host": host_of(link), "path": path_of(link)})
    return unpacked(parsed.withColumn("judged", judged("host", "path")), pages, host=F.col("host"),
                    path=F.col("path"), rule=F.col("judged.rule"), verdict=F.col("judged.verdict"))
