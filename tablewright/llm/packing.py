"""Packing of tokenised documents into fixed-length training sequences.

Documents are cut into full sequences and a rest, and the rest into a part
on a grid of 32 tokens and a tail below it, so there are few different
lengths.  These are a cutting-stock problem, whose linear program has one row
per length and never grows with the corpus.  It is solved by column
generation: a knapsack program finds the next pattern.  Whole uses of each
pattern are kept, the few pieces left over are fitted by subset sums, and
every piece finds its place from its rank among those of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.bpe import id_table, read_tokenizer, token_blocks
from tablewright.llm.texts import read_table
from tablewright.sources.warehouse import checkpoint_root

#: Column generation ends when the patterns are within this share of the best possible.
LP_GAP = 0.0005
#: It also ends after this many patterns per length; those found by then are used.
LP_STEPS = 20
#: Rests of documents are cut at a multiple of this many tokens.
GRID = 32


def stored_length(used: int, capacity: int) -> int:
    """What a sequence of ``used`` tokens takes: a power of two is stored as it is, all others are padded."""
    return used if used & (used - 1) == 0 else capacity


def best_patterns(lengths: np.ndarray, values: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The most valuable exact filling of each size (unbounded knapsack) and the last piece in it."""
    worth, last = np.full(capacity + 1, -np.inf), np.full(capacity + 1, -1)
    worth[0] = 0
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for size in range(1, capacity + 1):
        if n := fitting[size]:
            options = values[:n] + worth[size - lengths[:n]]
            last[size] = options.argmax()
            worth[size] = options[last[size]]
    return worth, last


def cutting_patterns(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[float, np.ndarray]]:
    """How often to use which pattern (pieces per length) so that all pieces are cut with little padding."""
    n = len(lengths)
    basis = np.diag(capacity // lengths).astype(float)
    costs = np.array([stored_length(w * (capacity // w), capacity) for w in lengths.tolist()], float)
    inverse, uses = np.diag(1 / np.diag(basis)), counts / np.diag(basis)
    sizes = np.arange(capacity + 1)
    stored = np.array([1, *(stored_length(s, capacity) for s in range(1, capacity + 1))], float)
    tokens = float(counts @ lengths)
    for _ in range(LP_STEPS * n):
        if costs @ uses <= tokens * (1 + LP_GAP):
            break
        prices = costs @ inverse
        worth, last = best_patterns(lengths, prices, capacity)
        gains = worth - stored
        if gains.max() <= 1e-7 or prices @ counts / (worth[1:] / stored[1:]).max() >= (1 - LP_GAP) * (costs @ uses):
            break
        for size in sizes[np.argsort(-gains)[:8]]:
            cost, pattern = stored[size], np.zeros(n)
            while size > 0:
                pattern[last[size]] += 1
                size -= lengths[last[size]]
            if costs @ inverse @ pattern <= cost + 1e-7:
                continue
            change = inverse @ pattern
            rises = change > 1e-9
            ratios = np.where(rises, uses / np.where(rises, change, 1), np.inf)
            out = int(ratios.argmin())
            uses = np.maximum(uses - ratios[out] * change, 0)
            uses[out], costs[out], basis[:, out] = ratios[out], cost, pattern
            row = inverse[out] / change[out]
            inverse -= np.outer(change, row)
            inverse[out] = row
    return [(use, basis[:, k].astype(int)) for k, use in enumerate(uses)]


def fill_sequence(left: Counter, capacity: int) -> list[int]:
    """Take the longest piece left and those that fill the rest of a sequence best."""
    sizes = sorted((size for size, count in left.items() if count), reverse=True)
    taken, room = [sizes[0]], capacity - sizes[0]
    reached, steps = 1, []
    for size in sizes:
        for _ in range(min(left[size] - (size == sizes[0]), room // size)):
            if reached >> room & 1:
                break
            steps.append((size, reached))
            reached |= (reached << size) & ((2 << room) - 1)
    at = reached.bit_length() - 1
    for size, before in reversed(steps):
        if not before >> at & 1:
            taken.append(size)
            at -= size
    left.subtract(taken)
    return taken


def plan_slots(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Places for all pieces: rows of (length, first rank, first sequence, pieces of this length in each, offset).

    There are at most a few for each length and pattern, whatever the number of pieces.
    """
    slots, ranks, sequence = [], Counter(), 0

    def place(pattern: list[tuple[int, int]], repeats: int) -> None:
        nonlocal sequence
        offset = 0
        for length, copies in pattern:
            slots.append((length, ranks[length], sequence, copies, offset))
            ranks[length] += copies * repeats
            offset += length * copies
        sequence += repeats

    if full := histogram.get(capacity, 0):
        place([(capacity, 1)], full)
    left = Counter({length: count for length, count in histogram.items() if length < capacity})
    if left:
        lengths = np.array(sorted(left))
        for uses, pattern in cutting_patterns(lengths, np.array([left[w] for w in lengths.tolist()], float), capacity):
            if whole := int(uses + 1e-9):
                parts = [(int(lengths[k]), int(pattern[k])) for k in np.flatnonzero(pattern)]
                whole = min([whole, *(left[length] // copies for length, copies in parts)])
                if whole:
                    place(parts, whole)
                    left.subtract({length: copies * whole for length, copies in parts})
    while left.total():
        place(sorted(Counter(fill_sequence(left, capacity)).items(), reverse=True), 1)
    return np.array(sorted(slots), np.int64).reshape(-1, 5)


def piece_starts(tokens: int, capacity: int) -> list[int]:
    """Where the pieces of a document start."""
    rest = tokens // capacity * capacity
    starts = list(range(0, rest, capacity))
    return starts + [start for start in sorted({rest, rest + (tokens - rest) // GRID * GRID}) if start < tokens]


def cut_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` tokens: where they start, their checksum, and their rank
    among the pieces of one length in one task."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    names = ["key", "start", "length", "ids_crc32", "doc_tokens", "task", "task_rank"]

    def cut(batches):
        table, task, seen = id_table(shared.value), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for first, before, ids in token_blocks(batch.column(1), table):
                for row, (a, b) in enumerate(zip(before[:-1].tolist(), before[1:].tolist()), first):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    starts = piece_starts(len(own), capacity)
                    for start, end in zip(starts, [*starts[1:], len(own)]):
                        piece = own[start:end]
                        rows.append((row, start, len(piece), zlib.crc32(piece), len(own), task, seen[len(piece)]))
                        seen[len(piece)] += 1
            columns = np.array(rows, np.int64).reshape(-1, len(names)).T
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(columns[0])), *map(pa.array, columns[1:])], names)

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, f"key {rows.schema['key'].dataType.simpleString()}, " + ", ".join(f"{n} long" for n in names[1:]))


def pack(documents: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 1024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack every text, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``key``, start, length, ids_crc32, doc_tokens,
    sequence_id and offset.  Pieces lie in their sequences without gaps.  Null
    and empty texts are the end token alone; repeated rows are packed each.
    An empty table gives no rows.  Other columns are left out.
    """
    checkpoint_root(documents.sparkSession)
    # Ranks within tasks hold only while the rows stay where they are, so they are written down.
    pieces = cut_pieces(documents, tokenizer, end_id, capacity, key, text).checkpoint()
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = plan_slots(histogram, capacity)
    order = slots[:, 0] << 44 | slots[:, 1]
    names = ["key", "start", "length", "ids_crc32", "doc_tokens"]

    def assign(batches):
        for batch in batches:
            length, rank = (batch.column(n).to_numpy() for n in ("length", "rank"))
            slot = slots[np.searchsorted(order, length << 44 | rank, "right") - 1]
            turn = rank - slot[:, 1]
            columns = [batch.column(n) for n in names]
            columns += [pa.array(slot[:, 2] + turn // slot[:, 3]), pa.array(slot[:, 4] + turn % slot[:, 3] * length)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    ranked = pieces.join(counts.select("length", "task", before.alias("before")), ["length", "task"])
    ranked = ranked.select(*names, (F.col("before") + F.col("task_rank")).alias("rank"))
    packed = ranked.mapInArrow(assign, f"key {ranked.schema['key'].dataType.simpleString()}, " + ", ".join(f"{n} long" for n in [*names[1:], "sequence_id", "offset"]))
    return packed.withColumnRenamed("key", key)


def run_packed_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1,024 tokens."""
    return pack(read_table(spark, source_dir, "documents"), read_tokenizer("byte_bpe_50k.json", tokenizer_dir))
