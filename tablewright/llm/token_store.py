"""Token ids in compressed shards that can be searched without decoding them.

A shard holds the ids of consecutive documents as a wavelet matrix: one bit
plane per bit of an id, each ordered by the bits before.  With the number of
ones before every block, single tokens are read, counted and found in time that
doesn't depend on the shard's length.  A shard is one Parquet file of one row,
so Spark commits whole files only and reads them from any file system.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.bpe import id_table, read_tokenizer, token_blocks
from tablewright.llm.texts import partitions_for, read_table
from tablewright.sources.warehouse import checkpoint_root

#: A shard is closed at this many tokens.
SHARD_TOKENS = 4_000_000
#: Bits per counted block of a plane.
BLOCK = 512
LAYOUT = "part int, shard int, first_token long, n_tokens long, bits int, planes array<binary>, ones array<binary>, keys array<{key}>, lengths array<long>"


class WaveletMatrix:
    """A sequence of token ids as bit planes, the highest bit first."""

    def __init__(self, length: int, planes: list[np.ndarray], ones: list[np.ndarray]):
        self.length, self.planes, self.ones = length, planes, ones
        self.zeros = [length - int(before[-1]) for before in ones]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes, ones = [], []
        for bit in range(bits - 1, -1, -1):
            plane = (ids & ids.dtype.type(1 << bit)).astype(bool)
            packed = np.zeros(-(-len(ids) // BLOCK) * BLOCK // 8, np.uint8)
            packed[: -(-len(ids) // 8)] = np.packbits(plane, bitorder="little")
            counts = np.bitwise_count(packed.view(np.uint64)).reshape(-1, BLOCK // 64).sum(1, dtype=np.uint32)
            planes.append(packed)
            ones.append(np.concatenate([[0], np.cumsum(counts)]).astype(np.uint32))
            ids = ids[np.concatenate([np.flatnonzero(~plane), np.flatnonzero(plane)])]
        return cls(len(ids), planes, ones)

    def _rank(self, level: int, ends: np.ndarray) -> np.ndarray:
        """Ones before each position of a plane."""
        block = ends // BLOCK
        words = np.append(self.planes[level].view(np.uint64), np.zeros(BLOCK // 64, np.uint64)).reshape(-1, BLOCK // 64)[block]
        left = np.clip((ends % BLOCK)[:, None] - np.arange(0, BLOCK, 64), 0, 64).astype(np.uint64)
        mask = np.where(left == 64, ~np.uint64(0), (np.uint64(1) << (left % np.uint64(64))) - np.uint64(1))
        return self.ones[level][block].astype(np.int64) + np.bitwise_count(words & mask).sum(1, dtype=np.int64)

    def _select(self, level: int, bit: int, order: np.ndarray) -> np.ndarray:
        """Position of the one or zero that has ``order`` of its kind before it."""
        low, high = np.zeros(len(order), np.int64), np.full(len(order), self.length, np.int64)
        while (low < high).any():
            middle = (low + high) // 2
            ones = self._rank(level, middle + 1)
            enough = (ones if bit else middle + 1 - ones) > order
            low, high = np.where(enough | (low >= high), low, middle + 1), np.where(enough & (low < high), middle, high)
        return low

    def access(self, positions: np.ndarray) -> np.ndarray:
        """The ids at these positions."""
        at, found = np.asarray(positions, np.int64), np.zeros(len(positions), np.int64)
        for level in range(len(self.planes)):
            bit = self.planes[level][at // 8] >> (at % 8) & 1
            ones = self._rank(level, at)
            at = np.where(bit, self.zeros[level] + ones, at - ones)
            found = found << 1 | bit
        return found

    def _range(self, token: int, start: int, end: int) -> np.ndarray:
        ends = np.array([start, end], np.int64)
        for level in range(len(self.planes)):
            ones = self._rank(level, ends)
            ends = self.zeros[level] + ones if token >> (len(self.planes) - 1 - level) & 1 else ends - ones
        return ends

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often a token occurs between two positions."""
        first, last = self._range(token, start, self.length if end is None else end)
        return int(last - first)

    def find(self, token: int, start: int = 0, end: int | None = None) -> np.ndarray:
        """All positions of a token between two positions."""
        at = np.arange(*self._range(token, start, self.length if end is None else end))
        for level in range(len(self.planes) - 1, -1, -1):
            bit = token >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, bit, at - self.zeros[level] if bit else at)
        return np.sort(at)

    def tokens(self) -> np.ndarray:
        """The whole sequence."""
        ids = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in range(len(self.planes) - 1, -1, -1):
            plane = np.unpackbits(self.planes[level], count=self.length, bitorder="little").view(bool)
            ids[self.zeros[level] :] |= ids.dtype.type(1 << (len(self.planes) - 1 - level))
            before = np.empty_like(ids)
            before[np.concatenate([np.flatnonzero(~plane), np.flatnonzero(plane)])] = ids
            ids = before
        return ids


def write_tokens(documents: DataFrame, tokenizer: str, path: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all texts, each followed by ``end_id``, in ascending order of ``key``.

    Null keys come first; rows with equal keys are ordered by a hash of their
    texts.  Null and empty texts are the end id alone.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("order"))
    layout = LAYOUT.format(key=rows.schema["key"].dataType.simpleString())

    def shards(batches):
        table, part = id_table(shared.value), TaskContext.get().partitionId()
        bits = max(table.largest, end_id).bit_length()
        held, keys, lengths, shard, first = [], [], [], 0, 0

        def close() -> pa.RecordBatch:
            ids = np.concatenate(held).astype(np.uint16 if bits <= 16 else np.uint32)
            matrix = WaveletMatrix.build(ids, bits)
            values = [part, shard, first, len(ids), bits, [p.tobytes() for p in matrix.planes], [o.tobytes() for o in matrix.ones], keys, lengths]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.binary()), pa.list_(pa.binary()), pa.list_(key_type), pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], [c.split()[0] for c in layout.split(", ")])

        for batch in batches:
            key_type, own_keys = batch.schema.field(0).type, batch.column(0).to_pylist()
            for row, before, ids in token_blocks(batch.column(1), table):
                ends = np.arange(1, len(before)) + before[1:] - 1
                held.append(np.insert(ids, before[1:], end_id))
                lengths += np.diff(np.append(-1, ends)).tolist()
                keys += own_keys[row : row + len(before) - 1]
                if sum(map(len, held)) >= SHARD_TOKENS:
                    yield close()
                    first, shard = first + sum(map(len, held)), shard + 1
                    held, keys, lengths = [], [], []
        if held:
            yield close()

    ordered = rows.repartitionByRange(partitions_for(documents, text), "key", "order").sortWithinPartitions("key", "order")
    ordered.select("key", "text").mapInArrow(shards, layout).write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def read_shard(row: dict) -> WaveletMatrix:
    """The wavelet matrix of a stored shard."""
    planes = [np.frombuffer(plane, np.uint8) for plane in row["planes"]]
    return WaveletMatrix(row["n_tokens"], planes, [np.frombuffer(ones, np.uint32) for ones in row["ones"]])


def read_tokens(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """From the files: ``key``, start among all tokens, n_tokens, and the checksum of the ids of each document."""
    stored = spark.read.parquet(path)
    totals = stored.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    # One row per written partition.
    bases = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base"))

    def read(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                shard = {name: batch.column(name)[row].as_py() for name in ("part", "first_token", "n_tokens", "planes", "ones", "lengths")}
                ids = read_shard(shard).tokens().astype("<u4")
                ends = np.cumsum(shard["lengths"])
                starts = ends - shard["lengths"]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard["part"]] * len(ends), pa.int32()), batch.column("keys")[row].values, pa.array(starts + shard["first_token"]), pa.array(shard["lengths"], pa.int64()), pa.array(sums, pa.int64())],
                    ["part", "key", "own_start", "n_tokens", "ids_crc32"],
                )

    kind = stored.schema["keys"].dataType.elementType.simpleString()
    found = stored.mapInArrow(read, f"part int, key {kind}, own_start long, n_tokens long, ids_crc32 long").join(bases, "part")
    return found.select(F.col("key").alias(key), (F.col("base") + F.col("own_start")).alias("start"), "n_tokens", "ids_crc32")


def run_stored_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents and return where each lies, read from the files."""
    path = f"{checkpoint_root(spark)}/token-store-{uuid.uuid4().hex}"
    write_tokens(read_table(spark, source_dir, "documents"), read_tokenizer("word_bpe_49k.json", tokenizer_dir), path, end_id=2)
    return read_tokens(spark, path)
