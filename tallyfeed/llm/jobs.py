"""Ready-made corpus jobs: each takes (spark, data_dir) and returns one row per row or piece of a table.

``data_dir`` holds ``documents.parquet`` (doc_id, text, lang, source),
``embeddings.parquet`` (vec_id, embedding), ``pages.parquet`` (page_id, url, html)
and ``benchmark.parquet`` (item_id, text).
Tokenizer files are looked up in the folder named by TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfeed.config import new_work_dir
from tallyfeed.llm import (
    archives,
    attention_scores,
    exact_copies,
    fingerprints,
    languages,
    mixing,
    notices,
    packing,
    personal_data,
    search,
    token_counts,
    vector_links,
)
from tallyfeed.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _bucket(key: str, n: int) -> Column:
    """A row's fold: CRC-32 of its id written as text, modulo ``n``."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % n


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens, one row per piece, with a checksum of its ids."""
    pieces = packing.pack_documents(documents(spark, data_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact number of tokens of every document, and whether it exceeds a context of 1024."""
    return token_counts.count_tokens(documents(spark, data_dir))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and misspelt notices in every document.

    ``score`` is how well the best place found agrees with its phrase or notice:
    1 if letter by letter, 0 if there is none.
    """
    found = notices.find_notices(documents(spark, data_dir))
    labels = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*columns))), ",")
    closeness = F.transform("notices", lambda n: 1 - n["errors"] / F.greatest(F.length(n["wording"]), F.lit(1)))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        labels("places.label").alias("base_labels"),
        labels("places.label", "notices.label").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.greatest(F.array_max(closeness), F.lit(0.0)), F.lit(0.0))).alias("score"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by cosines of 0.95 or more."""
    return vector_links.near_vectors(read_table(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in 2 bits or fewer."""
    return fingerprints.near_copies(documents(spark, data_dir))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts but for the case of A-Z, and the one of each that stays."""
    return exact_copies.exact_copies(documents(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to WARC archives in the shared work folder, then reads every record back through the index."""
    folder = new_work_dir(spark, "warc")
    index = archives.write_archives(read_table(spark, data_dir, "pages"), folder)
    return archives.read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of those with a label."""
    docs = documents(spark, data_dir)
    model = languages.learn_languages(docs.where(_bucket("doc_id", 5) != 0))
    labelled = languages.label_languages(docs, model)
    return labelled.select("doc_id", (_bucket("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 5, 2, 1, repeating."""
    return mixing.mix_sources(documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document, learned from six sevenths of them."""
    docs = documents(spark, data_dir)
    scores = attention_scores.score_texts(docs, _bucket("doc_id", 7) != 2)
    return scores.select("doc_id", (_bucket("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def passages_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, to see whether the corpus gives its answers away."""
    return search.search_texts(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data stands in every document.

    The four kinds that are fully described by their letters and digits are also counted,
    and hashed together, so that two runs can be compared without the spans.
    """
    kinds = personal_data.KINDS[:4]
    spans = personal_data.find_personal_data(documents(spark, data_dir))
    written = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return spans.select("doc_id", *map(number, kinds), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
