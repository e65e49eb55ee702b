"""Secret scan that reads every distinct text once per rule version.

A ledger stores which rule version has scanned which content, and what it found. A run hashes
all texts, scans only the contents and rules that the ledger lacks, adds them to it, and joins
the findings back to every row that has the content.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlake.llm.tables import join_places, place_of, stored
from drawlake.session import new_work_dir

_SPANS = "array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more; a change of any
    of these needs a new ``version``, so that stored contents are scanned again."""
    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", 1, r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", 1, "AKIA[A-Z0-9]{12,}"),
    Rule("hex", 1, "[0-9a-f]{32,}"),
)


def _spans(rule: Rule, pieces: Column, matches: Column) -> Column:
    """Where the matches lie, from them and the pieces of text between them."""
    none = F.array().cast(_SPANS)

    def add(found: Column, item: Column) -> Column:
        start = found["at"] + F.length(item["piece"])
        end = start + F.length(item["match"])
        secret = F.regexp_extract(item["match"], rule.pattern, rule.group)
        span = F.array(F.struct(start.alias("start"), end.alias("end"))).cast(_SPANS)
        return F.struct(end.alias("at"), F.when(F.length(secret) >= rule.least, F.concat(
            found["spans"], span)).otherwise(found["spans"]).alias("spans"))

    pairs = F.arrays_zip(pieces.alias("piece"), matches.alias("match"))
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda a: a["spans"])


def _scan(contents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(``blob``, ``rule``, ``spans``) for the rules in each row's ``todo``."""
    columns = contents.columns
    for i, rule in enumerate(rules):
        contents = contents.withColumn(f"match{i}", F.when(
            F.array_contains("todo", rule.key),
            F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))))
    for i, rule in enumerate(rules):
        contents = contents.withColumn(f"piece{i}", F.when(
            F.size(f"match{i}") > 0, F.split("text", rule.pattern, -1)))
    results = [F.struct(F.lit(rule.key).alias("rule"), F.coalesce(
        _spans(rule, F.col(f"piece{i}"), F.col(f"match{i}")), F.array().cast(_SPANS)).alias("spans"))
        for i, rule in enumerate(rules)]
    return (contents.select("blob", "todo", F.explode(F.array(*results)).alias("found"))
            .where(F.array_contains("todo", F.col("found.rule"))).select("blob", "found.*"))


def find_secrets(versions: DataFrame, key: str = "doc_id", text: str = "text",
                 ledger: str | None = None, rules: Sequence[Rule] = RULES) -> DataFrame:
    """(``key``, ``blob``, ``secrets``) for every row of a stored table of text versions.

    ``blob`` is the SHA-256 of the text. ``secrets`` is an array of (``start``, ``kind``, ``end``)
    in code points, ``end`` exclusive, ordered by start and then by the order of ``rules``; the
    matches of a rule are leftmost and don't overlap. ``ledger`` is the folder of the ledger; it
    is created if it does not exist, and without one a run starts afresh. NULL text counts as
    empty. Repeated texts are scanned once and reported for each row, so a text that makes up a
    third of the table costs no more than any other. New texts are scanned where they lie, and a
    run without any scans nothing. Other columns are ignored.
    """
    spark = versions.sparkSession
    ledger = ledger or new_work_dir(spark, "secret-ledger")
    schema = f"blob binary, rule string, spans {_SPANS}"
    spark.createDataFrame([], schema).write.mode("append").parquet(ledger)
    content = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    row = place_of(versions)
    rows = stored(versions.select(F.col(f"`{key}`").alias("id"), row.alias("row"),
                                  F.unhex(F.sha2(content, 256)).alias("blob")), "text-versions")
    done = (spark.read.schema(schema).parquet(ledger).groupBy("blob")
            .agg(F.collect_set("rule").alias("done")))
    todo = F.array_except(F.array(*[F.lit(r.key) for r in rules]),
                          F.coalesce("done", F.array().cast("array<string>")))
    unseen = stored(rows.groupBy("blob").agg(F.min("row").alias("row")).join(done, "blob", "left")
                    .select("row", todo.alias("todo")).where(F.size("todo") > 0), "unseen-texts")
    if not unseen.isEmpty():
        texts = versions.select(row.alias("row"), content.alias("text"))
        contents = join_places(texts, unseen).select(F.unhex(F.sha2("text", 256)).alias("blob"), "todo", "text")
        _scan(contents, rules).write.mode("append").parquet(ledger)

    order = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.key), F.lit(i))])
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    found = (spark.read.schema(schema).parquet(ledger)
             .where((F.size("spans") > 0) & F.col("rule").isin([r.key for r in rules]))
             .groupBy("blob", "rule").agg(F.first("spans").alias("spans"))
             .select("blob", order[F.col("rule")].alias("nth"), F.explode("spans").alias("span"))
             .groupBy("blob").agg(F.array_sort(F.collect_list(F.struct(
                 "span.start", "nth", "span.end"))).alias("spans")))
    secrets = F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), kinds[s["nth"]].alias("kind"), s["end"].alias("end")))
    return rows.join(stored(found, "secrets"), "blob", "left").select(
        F.col("id").alias(key), F.lower(F.hex("blob")).alias("blob"),
        F.coalesce(secrets, F.array().cast("array<struct<start:int,kind:string,end:int>>")).alias("secrets"))
