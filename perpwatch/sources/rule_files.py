"""Rule files: YAML text with evaluation settings and rules, as analysts write them.

A file is an optional mapping ``defaults`` (``lookback_minutes``, ``min_rows``, ``cooloff_minutes``) and a
list ``rules`` of ``id``, ``metric``, ``op``, ``threshold`` and optionally ``desc``, ``severity``, ``actions`` and
``scope`` (``venue``, ``symbol``). JSON files are YAML too. Reading files needs PyYAML on the executors.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perpwatch.session import ship_by_value
from perpwatch.sources.rules import RuleSettings, load_rules

# The parser runs on executors; it travels with the task.
ship_by_value(sys.modules[__name__])

# Rules are typed one by one, so a malformed one doesn't spoil its neighbours.
FILE_TYPE = "struct<defaults:struct<lookback_minutes:int,min_rows:int,cooloff_minutes:int>,rules:array<string>>"
RULE_TYPE = ("struct<id:string,metric:string,op:string,threshold:string,desc:string,severity:string,actions:array<string>,"
             "scope:struct<venue:string,symbol:string>>")
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
SETTINGS = ["lookback_minutes", "min_rows", "cooloff_minutes"]


def yaml_as_json(text: str | None) -> str | None:
    """The JSON text of a YAML document; None when it isn't valid YAML or holds no mapping."""
    import yaml

    try:
        document = yaml.safe_load(text or "")
        return json.dumps(document, default=str) if isinstance(document, dict) else None
    except (yaml.YAMLError, ValueError, TypeError):
        return None


def parsed(files: DataFrame) -> DataFrame:
    """``file_name`` and ``doc``, the typed content of each file (NULL when it can't be used)."""
    @F.pandas_udf("string")
    def to_json(content: pd.Series) -> pd.Series:
        return content.map(yaml_as_json)

    return files.select("file_name", F.from_json(to_json("content"), FILE_TYPE).alias("doc"))


def number(text: Column) -> Column:
    """The value of a number written plainly or quoted; NULL for anything else."""
    return F.when(text.rlike(NUMBER), F.trim(text).try_cast("double"))


def rules_of_files(files: DataFrame) -> DataFrame:
    """Every rule of every file, validated within its file (``status``), with the file's settings as columns.

    ``files`` has ``file_name`` and ``content``. Missing settings take their defaults. A rule that isn't a
    mapping, or whose threshold isn't a number, is rejected as ``missing_field``. Files that are empty, no
    valid YAML or without rules give no row; ``problems`` names them.
    """
    base = RuleSettings()
    rule = parsed(files).select(
        "file_name", *[F.coalesce(F.col(f"doc.defaults.{s}"), F.lit(getattr(base, s))).alias(s) for s in SETTINGS],
        F.explode("doc.rules").alias("text")).withColumn("r", F.from_json("text", RULE_TYPE))
    table = rule.select(
        "file_name", *SETTINGS, F.col("r.id").alias("rule_id"), "r.metric", "r.op", number(F.col("r.threshold")).alias("threshold"),
        F.col("r.desc").alias("description"), "r.severity", "r.actions", F.col("r.scope.venue").alias("scope_venue"),
        F.col("r.scope.symbol").alias("scope_symbol"))
    return load_rules(table, per=("file_name", *SETTINGS))


def problems(files: DataFrame) -> DataFrame:
    """What can't be used: ``file_name``, ``rule_id`` (NULL for a whole file) and ``reason``.

    Reasons: ``unreadable`` (empty or no valid YAML mapping), ``no_rules``, and the statuses of rejected rules.
    """
    empty = F.coalesce(F.size("doc.rules"), F.lit(0)) <= 0
    whole = parsed(files).select("file_name", F.lit(None).cast("string").alias("rule_id"),
                                 F.when(F.col("doc").isNull(), F.lit("unreadable")).when(empty, F.lit("no_rules")).alias("reason"))
    rejected = rules_of_files(files).select("file_name", "rule_id", F.col("status").alias("reason"))
    return whole.where(F.col("reason").isNotNull()).unionByName(rejected.where(F.col("reason") != "ok"))


def read_rule_file(spark: SparkSession, path: str) -> tuple[RuleSettings, DataFrame]:
    """Settings and rule table of one rule file, for the jobs that run under a single file.

    An empty file or list means no rules. Text that isn't valid YAML raises ValueError, so a broken
    file never passes for one that switches all rules off.
    """
    text = spark.read.text(path, wholetext=True).select(F.lit(path).alias("file_name"), F.col("value").alias("content"))
    row = text.join(parsed(text), "file_name", "left").first()
    if row is not None and row.doc is None and (row.content or "").strip():
        raise ValueError(f"not a rule file: {path}")
    given = row.doc.defaults.asDict() if row is not None and row.doc is not None and row.doc.defaults is not None else {}
    settings = RuleSettings(**{name: value for name, value in given.items() if value is not None})
    rules = rules_of_files(text)
    return settings, rules.drop("file_name", *SETTINGS, "status")
