"""Ranked search of a set of queries in all texts, lists of rare terms first.

A first pass reduces every text to its length and the query terms in it, which is
stored. Once the numbers of all texts are known, each task turns its share of them
into lists of documents by term, a block at a time. A query's short lists are
summed up front, term at a time, into one list of accumulators. That list and the
long lists are then read document at a time: a long list is only looked into for
documents that could still reach the best ones found so far, and skipped elsewhere.
All scores are whole numbers, so any way to add them up gives the same ranks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfeed.llm.frames import stored, utf8
from tallyfeed.llm.notices import word_line

#: Queries that are searched in one pass over the texts.
QUERIES_PER_PASS = 5000
#: Documents that are turned into lists together.
BLOCK = 16_384
#: Lists with fewer than one document in so many are short.
SHORT = 64
#: Documents between two looks at the best scores.
WINDOW = 2048
#: Stands for a null id, so that it comes after all others among equal scores.
NO_ID = np.iinfo("i8").max


def terms_of(text: str | None) -> Counter[bytes]:
    """Terms and how often each occurs: runs of letters, digits and characters beyond ASCII, A-Z lower-cased."""
    return Counter(word_line((text or "").encode()).split())


def reduced_texts(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Rows (doc_id, length, terms, counts) of texts with any term at all; only those in ``terms`` are listed."""
    shipped = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shipped.value
        for batch in batches:
            ids, lengths, found, counts = [], [], [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                words = word_line(text).split()
                if not words:
                    continue
                seen = Counter(words)
                hits = seen.keys() & numbers.keys()
                ids.append(doc)
                lengths.append(len(words))
                found.append([numbers[t] for t in hits])
                counts.append([seen[t] for t in hits])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                ["doc_id", "length", "terms", "counts"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, length long, terms array<int>, counts array<long>")


def holders(texts: DataFrame, n: int) -> np.ndarray:
    """For each of ``n`` terms the number of texts that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n, "i8")
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=n)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["term", "n"])

    counts = texts.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    out = np.zeros(n, "i8")
    for term, count in counts.collect():
        out[term] = count
    return out


class Best:
    """The best documents of one query so far."""

    def __init__(self, most: int):
        self.most, self.scores, self.ids = most, np.zeros(0, "i8"), np.zeros(0, "i8")

    @property
    def least(self) -> int:
        """The score that a further document must reach."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        first = np.lexsort((ids, -scores))[: self.most]
        self.scores, self.ids = scores[first], ids[first]


class Block:
    """Lists of documents, and of what each adds to a score, by term."""

    def __init__(self, table: pa.Table, weights: np.ndarray, n_texts: int, n_words: int):
        column = lambda name: table.column(name).combine_chunks()
        self.ids = table.column("doc_id").fill_null(NO_ID).to_numpy()
        lists = column("terms")
        term, count = lists.flatten().to_numpy(), column("counts").flatten().to_numpy()
        doc = np.repeat(np.arange(len(self.ids)), lists.value_lengths().to_numpy())
        length = 75 + 25 * table.column("length").to_numpy() * n_texts // n_words
        order = np.argsort(term, kind="stable")
        term, doc, count = term[order], doc[order], count[order]
        self.doc = doc
        self.part = weights[term] * (1_000_000_000 * count // (1000 * count + 12 * length[doc]))
        self.starts = np.searchsorted(term, np.arange(len(weights) + 1))

    def search(self, query: list[tuple[int, int]], best: Best) -> None:
        """Adds the documents of the block to ``best`` that belong there; ``query`` has (term, repeats)."""
        short, long = [], []
        for term, repeats in query:
            a, b = self.starts[term], self.starts[term + 1]
            if a < b:
                (short if (b - a) * SHORT < len(self.ids) else long).append((self.doc[a:b], repeats * self.part[a:b]))
        if short:
            sums = np.zeros(len(self.ids), "i8")
            for doc, part in short:
                sums[doc] += part
            doc = np.flatnonzero(sums)
            long.append((doc, sums[doc]))
        lists = sorted(((int(part.max(initial=0)), doc, part) for doc, part in long), key=lambda x: x[0])
        most = np.cumsum([0, *(bound for bound, _, _ in lists)])
        at = 0
        while at < len(self.ids):
            # Documents that stand in the first lists only cannot be among the best.
            lead = int(np.searchsorted(most[1:], best.least, "left"))
            leading = lists[lead:]
            heads = [(np.searchsorted(doc, at), doc, part) for _, doc, part in leading]
            nexts = [int(doc[k]) for k, doc, _ in heads if k < len(doc)]
            if not nexts:
                return
            at = min(nexts)
            sums = np.zeros(WINDOW, "i8")
            for k, doc, part in heads:
                end = np.searchsorted(doc, at + WINDOW)
                sums[doc[k:end] - at] += part[k:end]
            found = np.flatnonzero(sums)
            sums = sums[found]
            found += at
            for k in range(lead - 1, -1, -1):
                able = sums + most[k + 1] >= best.least
                found, sums = found[able], sums[able]
                if not len(found):
                    break
                _, doc, part = lists[k]
                place = np.minimum(np.searchsorted(doc, found), len(doc) - 1)
                sums = sums + np.where(doc[place] == found, part[place], 0)
            able = sums >= best.least
            if able.any():
                best.add(sums[able], self.ids[found[able]])
            at += WINDOW


def _pass(docs: DataFrame, queries: list[tuple], item_type: str, most: int) -> DataFrame:
    """(item_id, doc_id, score): the best documents of each task's share, for queries (item_id, terms)."""
    numbers: dict[bytes, int] = {}
    asked = [(item, [(numbers.setdefault(t, len(numbers)), n) for t, n in terms.items()]) for item, terms in queries]
    texts = stored(reduced_texts(docs, numbers), "search")
    n_texts, n_words = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = holders(texts, len(numbers))
    weights = np.array([math.floor(1000 * math.log((2 * n_texts + 2) / (2 * int(df) + 1))) for df in held], "i8")
    shipped = docs.sparkSession.sparkContext.broadcast((asked, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weights = shipped.value
        best = [Best(most) for _ in asked]

        def search(held: list[pa.RecordBatch]) -> None:
            block = Block(pa.Table.from_batches(held), weights, n_texts, n_words)
            for (_, query), found in zip(asked, best):
                block.search(query, found)

        held, rows = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                held.append(batch.slice(at, BLOCK))
                rows += held[-1].num_rows
                if rows >= BLOCK:
                    search(held)
                    held, rows = [], 0
        if rows:
            search(held)
        number = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        if len(number):
            ids, scores = np.concatenate([b.ids for b in best]), np.concatenate([b.scores for b in best])
            yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(ids, mask=ids == NO_ID), pa.array(scores)], ["_query", "doc_id", "score"])

    found = texts.mapInArrow(run, "_query long, doc_id long, score long")
    # Each task sends the best of its share only, and Spark drops more before the shuffle.
    order = Window.partitionBy("_query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    items = docs.sparkSession.createDataFrame([(k, item) for k, (item, _) in enumerate(queries)], f"_query long, item_id {item_type}")
    return ranked.join(F.broadcast(items), "_query").select("item_id", "rank", "doc_id", "score")


def search_texts(docs: DataFrame, queries: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` best documents of ``docs`` (doc_id, text) for each query (item_id, text).

    Returns item_id, rank (from 1), doc_id and score. A document scores the more, the
    rarer the query's terms that it holds, the more often it holds them and the shorter
    it is. Only scores above 0 count; equal ones rank by doc_id, null last.
    Null texts and texts without a term find nothing and are not found; no documents
    or no queries give no rows. Repeated rows of ``docs`` are each ranked. Queries
    that are equal in both columns count once; an item_id with several texts has ranks for
    each of them. Other columns are left out.
    """
    item_type = queries.schema["item_id"].dataType.simpleString()
    passes, block = [], []
    for item, text in queries.select("item_id", "text").distinct().toLocalIterator():
        terms = terms_of(text)
        if terms:
            block.append((item, terms))
        if len(block) == QUERIES_PER_PASS:
            passes.append(_pass(docs, block, item_type, most))
            block = []
    if block or not passes:
        passes.append(_pass(docs, block, item_type, most))
    return reduce(DataFrame.unionByName, passes)
