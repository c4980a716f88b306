"""Program names that are variants of one another: finding them and merging their rows."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfeed.config import stored
from tallyfeed.operators.spelling import close_names
from tallyfeed.shipping import ship_with_tasks

ship_with_tasks(__name__)


def normalize_name(names: pd.Series) -> pd.Series:
    """Unicode NFC, white space trimmed at both ends, lower case."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def normal_form(name: str) -> Column:
    """The form that variants of a name share. It runs in Python, so apply it to distinct names."""
    return F.pandas_udf(normalize_name, "string")(F.col(name))


def name_variants(records: DataFrame) -> DataFrame:
    """Groups of exact program names that share one normal form."""
    per_name = records.groupBy("program").agg(F.count(F.lit(1)).alias("_n"))
    grouped = per_name.withColumn("norm", normal_form("program")).groupBy("norm").agg(
        F.sort_array(F.collect_list("program")).alias("names"),
        F.count(F.lit(1)).alias("variants"),
        F.sum("_n").alias("messages"),
    )
    return grouped.where(F.col("variants") >= 2)


def merge_variants(table: DataFrame) -> DataFrame:
    """The keyed table with one name per group of variants and one row per episode of the group.

    The name is that of the group's latest row, and the latest row of an episode
    wins; the lower name decides between rows with the same ``seq``.
    """
    names = table.groupBy("program").agg(F.max("seq").alias("_last")).withColumn("_norm", normal_form("program"))
    latest_first = Window.partitionBy("_norm").orderBy(F.desc("_last"), "program")
    named = names.select("program", F.first("program").over(latest_first).alias("_name"))
    latest = F.struct(-F.col("seq"), "program")
    merged = table.join(named, "program").groupBy("_name", "season", "episode").agg(
        F.min_by(F.struct("rating", "seq"), latest).alias("_row")
    )
    return merged.select(F.col("_name").alias("program"), "season", "episode", "_row.rating", "_row.seq")


def misspelt_names(table: DataFrame, records: DataFrame) -> DataFrame:
    """Pairs of program names in normal form, one or two letters apart, with the messages under each.

    Names come from the keyed ``table`` and from ``records``, which has one row per
    message; far fewer messages under one name than under the other mark it as the misspelt one.
    """
    counted = records.groupBy("program").agg(F.count(F.lit(1)).alias("_n"))
    known = counted.unionByName(table.select("program", F.lit(0).cast("long").alias("_n")).distinct())
    names = known.groupBy("program").agg(F.sum("_n").alias("_n")).groupBy(normal_form("program").alias("name")).agg(F.sum("_n").alias("messages"))
    names = stored(names, "names")
    under = lambda side: names.select(F.col("name").alias(f"name_{side}"), F.col("messages").alias(f"messages_{side}"))
    return close_names(names).join(under("a"), "name_a").join(under("b"), "name_b").select("name_a", "name_b", "edits", "messages_a", "messages_b")
