"""Exact search for the largest inner products, on a bit-sliced index.

The index holds blocks of whole-number vectors as bitmaps: one for each
attribute and binary digit, with a bit for every vector.  A query adds the
leading slices of all attributes with bitmap arithmetic, once for every binary
digit of its own that is set.  The slices of the sum, read from the most
significant one downward, tell the k-th largest sum.  What the other digits can
add is bounded, so only rows near that boundary need their exact products.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.texts import read_table
from tablewright.llm.vectors import whole_numbers

#: Vectors in a block of the index, and queries that meet a block in one task.
BLOCK_ROWS, PART_ROWS = 1 << 16, 256
#: Slices of an attribute that are added; the digits below them are resolved exactly.
LEADING = 6
_INDEX = "dims int, block long, ids binary, low binary, slices binary"


def slice_vectors(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest value of each attribute, and bitmaps [attribute, digit, word] of what lies above it."""
    low = values.min(axis=0)
    above = np.zeros((values.shape[1], -(-len(values) // 64) * 64), np.uint64)
    above[:, : len(values)] = (values - low).T
    digits = max(1, int(above.max(initial=0)).bit_length())
    packed = [np.packbits((above >> np.uint64(i) & np.uint64(1)).astype(bool), axis=1, bitorder="little") for i in range(digits)]
    return low, np.stack(packed, axis=1).view(np.uint64)


class SlicedBlock:
    """Vectors with ascending ids, as bitmaps."""

    def __init__(self, ids: np.ndarray, low: np.ndarray, slices: np.ndarray):
        self.ids, self.slices, self.inverse = ids, slices, ~slices
        bits = np.unpackbits(slices.view(np.uint8), axis=2, count=len(ids), bitorder="little")
        self.values = np.repeat(low[None, :], len(ids), axis=0)
        for digit in range(slices.shape[1]):
            self.values += bits[:, digit].T.astype(np.int64) << digit
        used = slices.any(axis=2)
        self.digits = [int(np.flatnonzero(row)[-1]) + 1 if row.any() else 0 for row in used]
        self.live = np.packbits(np.arange(slices.shape[2] * 64) < len(ids), bitorder="little").view(np.uint64)

    def add(self, query: list[int]) -> tuple[list[np.ndarray], int]:
        """Slices of the sum of the leading digits, and how much more the others can add.

        Attributes that the query weighs negatively count from their largest value down.
        """
        columns, rest = defaultdict(list), 0
        for slices, inverse, digits, weight in zip(self.slices, self.inverse, self.digits, query):
            skipped = max(0, digits - LEADING)
            rest += abs(weight) * ((1 << skipped) - 1)
            for bit in range(abs(weight).bit_length()):
                if abs(weight) >> bit & 1:
                    for digit in range(skipped, digits):
                        columns[bit + digit].append((slices if weight > 0 else inverse)[digit])
        total, place = [], 0
        while place <= max(columns, default=-1):
            column = columns[place]
            while len(column) > 2:
                a, b, c = column.pop(), column.pop(), column.pop()
                either = a ^ b
                columns[place + 1].append(a & b | either & c)
                column.append(either ^ c)
            if len(column) == 2:
                columns[place + 1].append(column[0] & column[1])
                column = [column[0] ^ column[1]]
            total.append(column[0] if column else np.zeros_like(self.live))
            place += 1
        return total, rest

    def top(self, query: np.ndarray, own: int | None, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the k best vectors whose id is not ``own``; equal ones by smaller id."""
        live = self.live
        mine = slice(*np.searchsorted(self.ids, [own, own + 1])) if own is not None else slice(0, 0)
        if mine.stop > mine.start:
            live = live.copy()
            for row in range(mine.start, mine.stop):
                live[row // 64] &= ~np.uint64(1 << row % 64)
        total, rest = self.add(query.tolist())
        near = at_least(total, kth_largest(total, live, k) - rest, live)
        rows = np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little"))
        scores = self.values[rows] @ query
        best = np.argsort(-scores, kind="stable")[:k]
        return self.ids[rows[best]], scores[best]


def kth_largest(total: list[np.ndarray], live: np.ndarray, k: int) -> int:
    """The k-th largest number among those that ``total`` holds in slices; 0 if there are fewer."""
    value, wanted = 0, k
    for place in range(len(total) - 1, -1, -1):
        larger = live & total[place]
        found = int(np.bitwise_count(larger).sum())
        if found >= wanted:
            live, value = larger, value | 1 << place
        else:
            live, wanted = live & ~total[place], wanted - found
    return value


def at_least(total: list[np.ndarray], bound: int, live: np.ndarray) -> np.ndarray:
    """Which of the live numbers reach the bound."""
    if bound <= 0:
        return live
    larger = np.zeros_like(live)
    for place in range(len(total) - 1, -1, -1):
        if bound >> place & 1:
            live = live & total[place]
        else:
            larger |= live & total[place]
            live = live & ~total[place]
    return larger | live


def _build(table: pa.Table, scale: int) -> pa.Table:
    """One row of the index from the vectors of a block."""
    usable, values = whole_numbers(table["vector"].combine_chunks(), scale)
    ids = table["id"].to_numpy()[usable]
    columns = {"dims": [], "block": [], "ids": [], "low": [], "slices": []}
    if len(ids) and values.shape[1]:
        order = np.argsort(ids, kind="stable")
        low, slices = slice_vectors(values[order])
        row = [table["dims"][0].as_py(), table["block"][0].as_py(), ids[order].tobytes(), low.tobytes(), slices.tobytes()]
        columns = {name: [value] for name, value in zip(columns, row)}
    types = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, t) for c, t in zip(columns.values(), types)], list(columns))


def search_largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each query the ``k`` vectors with the largest inner product, but for the row with its own id.

    Components count as floor(scale * x).  Returns query_id, rank from 1,
    vec_id and score; equal scores rank by smaller id, and a query with fewer
    than ``k`` other vectors gets them all.  Null ids, and vectors that are
    null, empty or hold a null or non-finite component, take no part.  Only
    vectors of the same length meet.  Rows of ``vectors`` that repeat an id
    are vectors of their own; repeated queries count once.  Products must fit
    64 bits.
    """
    blocks, parts = (max(1, -(-df.count() // size)) for df, size in ((vectors, BLOCK_ROWS), (queries, PART_ROWS)))

    def dealt(df: DataFrame, name: str, groups: int) -> DataFrame:
        rows = df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.size(vector).alias("dims"))
        return rows.where("id IS NOT NULL AND dims > 0").withColumn(name, F.pmod(F.xxhash64("id"), F.lit(groups).cast("long")))

    def every(groups: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))

    def search(cell: pa.Table, index: pa.Table) -> pa.Table:
        found = []
        if cell.num_rows and index.num_rows:
            ids, low, slices = (np.frombuffer(index[name][0].as_buffer(), dtype) for name, dtype in (("ids", np.int64), ("low", np.int64), ("slices", np.uint64)))
            block = SlicedBlock(ids, low, slices.reshape(len(low), -1, -(-len(ids) // 64)))
            usable, values = whole_numbers(cell["vector"].combine_chunks(), scale)
            for own, query in zip(cell["id"].to_numpy()[usable].tolist(), values):
                best, scores = block.top(query, own, k)
                found.append((np.full(len(best), own), best, scores))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    index = dealt(vectors, "block", blocks).groupBy("dims", "block").applyInArrow(lambda table: _build(table, scale), _INDEX)
    cell = ["dims", "block", "part"]
    left = dealt(queries, "part", parts).distinct().withColumn("block", every(blocks))
    right = index.withColumn("part", every(parts))
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_largest_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, source_dir, "embeddings")
    return search_largest_products(vectors, vectors.where("vec_id % 50 = 0"))
