"""Reversed lexical search: the items are indexed, and the documents stream past.

Searching a corpus for many short items needs no index of the corpus.  An
inverted index over the terms of a bounded number of items is broadcast, each
document's term counts run through it, and every task keeps the best documents
of each item in a heap.  The heaps are merged at the end.
"""

from __future__ import annotations

import heapq
import math
import uuid
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.texts import TERM_BYTES, ragged, read_table, text_blocks
from tablewright.sources.warehouse import checkpoint_root

#: Item terms in one broadcast index; further items are searched for in runs of their own.
INDEX_TERMS = 1_000_000
#: Pairs of document and item that are scored at once.
BLOCK_PAIRS = 1 << 21
#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_LAST = (1 << 63) - 1


class ItemIndex:
    """Terms of items, each with the items that hold it."""

    def __init__(self, pairs: list[tuple[object, str]]):
        numbers = {item: n for n, item in enumerate(dict.fromkeys(item for item, _ in pairs))}
        self.names = list(numbers)
        self.terms = {term: n for n, term in enumerate(sorted({term.encode() for _, term in pairs}))}
        held = np.array(sorted((self.terms[term.encode()], numbers[item]) for item, term in pairs), np.int64).reshape(-1, 2)
        self.items, self.starts = held[:, 1], np.searchsorted(held[:, 0], np.arange(len(self.terms) + 1))

    def count(self, column: pa.Array):
        """By runs of texts: the first one's row, terms in each text, and (text, item term, occurrences) as arrays."""
        known = max(1, len(self.terms))
        for row, data, offsets in text_blocks(column):
            raw, offsets = data.tobytes().translate(TERM_BYTES), offsets.tolist()
            words = [raw[start:end].split() for start, end in zip(offsets, offsets[1:])]
            lengths = np.array([len(own) for own in words], np.int64)
            terms = np.fromiter((n for own in words for n in map(self.terms.get, own, repeat(-1))), np.int64, lengths.sum())
            keys = (np.repeat(np.arange(len(words)) * known, lengths) + terms)[terms >= 0]
            keys, times = np.unique(keys, return_counts=True)
            yield row, lengths, keys // known, keys % known, times


class BestDocuments:
    """The best documents of each item so far, in heaps of at most ``k``; equal scores rank by smaller id."""

    def __init__(self, items: int, k: int):
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in range(items)]
        self.least, self.k = np.ones(items, np.int64), k

    def update(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in scores by document and item."""
        least = self.least
        if len(ids) > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=0)[-self.k])
        rows, items = np.nonzero(scores >= least)
        found = scores[rows, items]
        order = np.lexsort((ids[rows], -found, items))
        rows, items, found = rows[order], items[order], found[order]
        best = np.arange(len(items)) - np.searchsorted(items, items) < self.k
        for item, score, number in zip(items[best].tolist(), found[best].tolist(), ids[rows[best]].tolist()):
            heap = self.heaps[item]
            (heapq.heappush if len(heap) < self.k else heapq.heappushpop)(heap, (score, -number))
            if len(heap) == self.k:
                self.least[item] = heap[0][0]


def term_statistics(documents: DataFrame, index) -> tuple[int, int, np.ndarray]:
    """Documents that have terms, all their terms, and how many documents hold each item term."""

    def count(batches):
        holding, total, terms = np.zeros(len(index.value.terms), np.int64), 0, 0
        for batch in batches:
            for _, lengths, _, found, _ in index.value.count(batch.column("text")):
                holding += np.bincount(found, minlength=len(holding))
                total, terms = total + int((lengths > 0).sum()), terms + int(lengths.sum())
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict({"term": [-2, -1, *held.tolist()], "n": [total, terms, *holding[held].tolist()]})

    counts = dict(documents.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    return counts.get(-2, 0), counts.get(-1, 0), np.array([counts.get(n, 0) for n in range(len(index.value.terms))], np.int64)


def term_weights(documents: int, holding: np.ndarray) -> np.ndarray:
    """What each term counts, by the number of documents that hold it."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)


def _best_in_tasks(documents: DataFrame, index, k: int, item_type: str) -> DataFrame:
    """(item, id, score) of the best documents that each task has for each item."""
    total, terms, holding = term_statistics(documents, index)
    weights = term_weights(total, holding)

    def search(batches):
        items = index.value
        best, starts, sizes = BestDocuments(len(items.names), k), items.starts[:-1], np.diff(items.starts)
        step = max(1, BLOCK_PAIRS // max(1, len(items.names)))
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for row, lengths, texts, found, times in items.count(batch.column("text")):
                damping = 8 * (10 + 90 * lengths * total // max(1, terms))
                gains = weights[found] * (1_000_000_000 * times // (1000 * times + damping[texts]))
                for first in range(0, len(lengths), step):
                    a, b = np.searchsorted(texts, [first, first + step])
                    scores, held = np.zeros((min(step, len(lengths) - first), len(items.names)), np.int64), sizes[found[a:b]]
                    at = np.repeat(texts[a:b] - first, held), items.items[ragged(starts[found[a:b]], held)]
                    np.add.at(scores, at, np.repeat(gains[a:b], held))
                    best.update(ids[row + first : row + first + len(scores)], scores)
        rows = [{"item": name, "id": -number, "score": score} for name, heap in zip(items.names, best.heaps) for score, number in heap]
        yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("item", pa.string() if item_type == "string" else pa.int64()), ("id", pa.int64()), ("score", pa.int64())])
    return documents.mapInArrow(search, f"item {item_type}, id long, score long")


def search_items(documents: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` best documents of each item, by the terms that they share.

    Rare terms count more, repeats ever less, and terms of long documents less.
    Returns ``item``, rank from 1, ``key`` and score, for scores above 0; equal
    ones rank by smaller key, null keys last.  Null texts have no terms.  Rows
    of ``items`` that share an id are one item with all their terms; rows of
    ``documents`` that share a key are documents of their own.  The documents
    are read twice for every INDEX_TERMS terms of items.
    """
    spark = documents.sparkSession
    item_type = "string" if dict(items.dtypes)[item] == "string" else "long"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    found = F.transform(F.regexp_extract_all(item_text, F.lit(TERM), F.lit(0)), lambda term: F.translate(term, upper, lower))
    terms = items.select(F.col(item).cast(item_type).alias("item"), F.explode(F.array_distinct(found)).alias("term")).distinct()
    parts = -(-terms.count() // INDEX_TERMS)
    texts = documents.select(F.coalesce(F.col(key).cast("long"), F.lit(_LAST)).alias("id"), F.col(text).alias("text"))
    folder = f"{checkpoint_root(spark)}/searched-{uuid.uuid4().hex}"
    for part in range(max(1, parts)):
        index = spark.sparkContext.broadcast(ItemIndex(terms.where(F.pmod(F.xxhash64("item"), F.lit(max(1, parts))) == part).collect()))
        if part == 0 or index.value.names:
            _best_in_tasks(texts, index, k, item_type).write.parquet(f"{folder}/part={part}")
        index.unpersist()
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    best = spark.read.parquet(folder).withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select(F.col("item").alias(item), "rank", F.nullif("id", F.lit(_LAST)).alias(key), "score")


def run_best_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents nearest to each benchmark item."""
    return search_items(*(read_table(spark, source_dir, name) for name in ("documents", "benchmark")))
