"""Prepares a corpus for training: language, exact and near copies, mix, packing.

``run(spark, data_dir)`` applies the stages to ``documents.parquet`` of that folder.
Each stage is written as Parquet and read again before the next begins, so an
executor that is lost costs no more than the work of one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfeed.llm.exact_copies import exact_copies
from tallyfeed.llm.fingerprints import near_copies
from tallyfeed.llm.frames import stored
from tallyfeed.llm.languages import label_languages, learn_languages
from tallyfeed.llm.mixing import mixed_documents
from tallyfeed.llm.packing import pack_documents
from tallyfeed.sources.tables import read_table


def in_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their language in ``lang``, found by the labels of others where it is null; those without a letter go.

    If no document has a label, ``lang`` stays null.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Whole rows travel as the key, so that they need not be joined again.
    rows = docs.select(F.struct(*docs.columns).alias("doc_id"), "text")
    found = label_languages(rows, model).where("lang_pred <> 'und'").select("doc_id.*", "lang_pred")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def _rows_and_keys(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` with the place of each row in its files, and (doc_id, text) with that place as part of the id."""
    rows = docs.select("*", F.concat_ws(":", "_metadata.file_path", "_metadata.row_index").alias("_place"))
    return rows, rows.select(F.struct("doc_id", "_place").alias("doc_id"), "text")


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one with the largest doc_id."""
    rows, keys = _rows_and_keys(docs)
    kept = exact_copies(keys).where("kept").select("doc_id._place")
    return rows.join(kept, "_place", "left_semi").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar fingerprints, the one with the smallest doc_id."""
    rows, keys = _rows_and_keys(docs)
    kept = near_copies(keys, words=3, apart=2).where("doc_id <=> component_id").select("doc_id._place")
    return rows.join(kept, "_place", "left_semi").select(*docs.columns)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, sources weighing 5, 2, 1, repeating."""
    return mixed_documents(docs, weights=(5, 2, 1), most=3)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in sequences of 4096, one row per piece of a document."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", in_known_languages),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("mix", mixed_to_weights),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed corpus made of all documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
