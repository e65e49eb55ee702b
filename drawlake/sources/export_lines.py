"""Parse retailer CSV export files held as text lines into typed retailer rows.

Each line is validated and split with built-in regular expressions, entirely inside the JVM:

* a field is either double-quoted (a quote inside written twice) or plain without quotes or
  commas; a line is well formed when it is a comma-separated list of such fields;
* an unquoted empty field is NULL, a quoted empty field the empty string; nothing is trimmed;
* identifiers must be 36-character hyphenated hexadecimal UUIDs and times must read
  'yyyy-MM-dd HH:mm:ss[.f{1,6}]+00'.

A file with any malformed line contributes no rows; the rejected files are reported with the
first malformed line number. Line 1 of each file is the header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawlake.schemas import RETAILERS, column_names

# Possessive repetition: the engine loops over a long field instead of recursing into it.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
LINE_PATTERN = rf"^{_FIELD}(?:,{_FIELD})*+$"
FIELD_PATTERN = rf",({_FIELD})"
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\+00$"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]x"

UUID_COLUMNS = ("id", "manufacturer_id", "buyer_account_id")
TIME_COLUMNS = ("created_at", "updated_at")


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"')
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2),
                             F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).when(field == F.lit(""), F.lit(None)).otherwise(field)


def _parse_time(text: Column) -> Column:
    return F.try_to_timestamp(text, F.lit(TIME_FORMAT))


def split_lines(lines: DataFrame) -> DataFrame:
    """Data lines with ``fields`` (unquoted values) and ``problem`` (NULL when well formed)."""
    data = lines.where(F.col("line_number") != 1)
    well_formed = F.col("line").rlike(LINE_PATTERN)
    raw = F.regexp_extract_all(F.concat(F.lit(","), F.col("line")), F.lit(FIELD_PATTERN), 1)
    fields = F.transform(raw, _unquote)
    staged = data.select("file_name", "line_number", well_formed.alias("_ok"),
                         F.when(well_formed, fields).alias("fields"))
    names = column_names(RETAILERS)
    at = {name: F.col("fields")[i] for i, name in enumerate(names)}
    problem = F.when(~F.col("_ok"), F.lit("unbalanced quotes"))
    problem = problem.when(F.size("fields") != len(names), F.lit("field count"))
    problem = problem.when(at["id"].isNull() | (at["id"] == F.lit("")), F.lit("empty id"))
    for name in UUID_COLUMNS:
        problem = problem.when(at[name].isNotNull() & ~at[name].rlike(UUID_PATTERN),
                               F.lit(f"bad {name}"))
    for name in TIME_COLUMNS:
        problem = problem.when(at[name].isNotNull() & (~at[name].rlike(TIME_PATTERN)
                                                       | _parse_time(at[name]).isNull()),
                               F.lit(f"bad {name}"))
    return staged.select("file_name", "line_number", "fields", problem.alias("problem"))


def rejected_files(split: DataFrame) -> DataFrame:
    """Files with a malformed line: first malformed line number and its problem."""
    bad = split.where(F.col("problem").isNotNull())
    return bad.groupBy("file_name").agg(
        F.min_by(F.struct("line_number", "problem"), "line_number").alias("_first")).select(
        "file_name", F.col("_first.line_number").alias("first_bad_line"),
        F.col("_first.problem").alias("problem"))


def parse_retailer_export(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed retailer rows of clean files, rejected files)."""
    split = split_lines(lines)
    rejects = rejected_files(split)
    clean = split.join(rejects.select("file_name"), "file_name", "left_anti")
    names = column_names(RETAILERS)
    typed = [(_parse_time(F.col("fields")[i]) if name in TIME_COLUMNS else F.col("fields")[i])
             .cast(RETAILERS[name].dataType).alias(name) for i, name in enumerate(names)]
    return clean.select("file_name", "line_number", *typed), rejects
