"""Operators on the message log: de-duplication, splitting and validation.

A consumer may read the same log row twice; such copies share their ``seq``
and every other column, so ``seq`` identifies a message. Operators whose
result counts or lists messages drop the copies; operators whose result
cannot change under copies (latest-by-key, max, min) leave them in place and
save the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfeed.functions import records as R


def distinct_messages(log: DataFrame, id_col: str = "seq") -> DataFrame:
    """One row per message id; copies of a row collapse into one."""
    return log.dropDuplicates([id_col])


def _split_once(log: DataFrame, value_col: str, split: Callable[[Column], Column] = R.record_fields) -> DataFrame:
    """Adds ``_fields``, computed once per row.

    Every later check reads the fields; if ``_fields`` were a plain alias,
    the optimizer would inline the split into each of them and the filter
    would grow past what code generation accepts. A one-element explode is
    a boundary the optimizer does not inline through.
    """
    return log.select("*", F.explode(F.array(split(F.col(value_col)))).alias("_fields"))


def with_fields(log: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``_fields`` (split value) and ``reason`` (null when valid)."""
    return _split_once(log, value_col).withColumn("reason", R.reject_reason(F.col("_fields")))


def split_raw(log: DataFrame, value_col: str = "value", id_col: str = "seq") -> DataFrame:
    """id and the four raw text fields of every value with at least four fields."""
    return (
        _split_once(log.select(id_col, value_col), value_col)
        .where(R.field_count(F.col("_fields")) >= len(R.FIELD_NAMES))
        .select(id_col, *R.raw_columns(F.col("_fields")))
    )


def parse_records(log: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Typed records (program, season, episode, rating) of the valid values.

    Invalid values are left out; ``rejects`` lists them with their reason and
    ``parse_records_strict`` stops the job on the first one instead.
    """
    return (
        with_fields(log, value_col)
        .where(F.col("reason").isNull())
        .select(*keep, *R.typed_columns(F.col("_fields")))
    )


def parse_records_strict(log: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Typed records, failing the job on the first invalid value.

    The check sits in a filter so that the optimizer cannot prune it away.
    """
    staged = with_fields(log, value_col)
    guard = F.when(
        F.col("reason").isNull(), F.lit(True)
    ).otherwise(F.raise_error(F.concat(F.lit("invalid record ("), F.col("reason"), F.lit("): "), F.col(value_col))))
    return staged.where(guard).select(*keep, *R.typed_columns(F.col("_fields")))


def rejects(log: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Rows whose value fails validation: the kept columns, the value and the first reason."""
    return (
        with_fields(log, value_col)
        .where(F.col("reason").isNotNull())
        .select(*keep, value_col, "reason")
    )


def repair(rejected: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Rejected messages with the typed fields of those that can be repaired, null for the others.

    Columns: the kept ones, the value, ``repaired`` and the record's fields.
    """
    tried = _split_once(rejected, value_col, R.repaired_fields).withColumn("repaired", R.reject_reason(F.col("_fields")).isNull())
    typed = tried.select(*keep, value_col, "repaired", *R.typed_columns(F.col("_fields")))
    fields = (F.when(F.col("repaired"), F.col(name)).alias(name) for name in R.FIELD_NAMES)
    return typed.select(*keep, value_col, "repaired", *fields)


def valid_flag(value_col: str = "value") -> Column:
    """True for a value that parses as a record.

    For use inside a single aggregate or projection; to filter, use
    ``with_fields`` so that the value is split only once.
    """
    return R.reject_reason(R.record_fields(F.col(value_col))).isNull()
