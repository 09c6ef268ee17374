"""Exact deduplication with a cuckoo-filter index of live text digests.

Each task keeps a cuckoo filter over the digests it holds, with the full
digests in its buckets.  A fingerprint that is in neither bucket proves a digest
new; one that is there is verified against the digest behind it.  Digests can be
inserted and deleted, and a filter that overflows is built anew, twice as large,
from the stored digests.
"""

from __future__ import annotations

from array import array

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.texts import read_table
from tablewright.sources.warehouse import checkpoint_root

#: Documents per task that holds an index, which bounds its memory.
KEYS_PER_TASK = 200_000
#: Digests that a task combines before it passes them on.
COMBINED_KEYS = 50_000
_SLOTS, _MOVES = 4, 200


class DigestIndex:
    """Live digests with the largest key and the number of their rows, in a cuckoo filter.

    The filter has buckets of four 16-bit fingerprints, and a digest's lies in
    one of two buckets.  Behind each fingerprint is the content that it stands
    for, which tells whether a hit is right.  Inserting into a full bucket
    moves fingerprints to their other bucket, each with its content.
    """

    def __init__(self, bits: int = 8):
        self.size = 0
        self._clear(bits)

    def _clear(self, bits: int) -> None:
        self.bits = bits
        self.marks = array("H", bytes(2 * _SLOTS << bits))
        self.content: list[list | None] = [None] * (_SLOTS << bits)

    def _buckets(self, digest: bytes) -> tuple[int, int, int]:
        """Fingerprint of a digest and its two buckets."""
        mark = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[2:10], "little") & (1 << self.bits) - 1
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ mark * 0x5BD1E995) & (1 << self.bits) - 1

    def _cell(self, bucket: int, mark: int, digest: bytes | None = None) -> int:
        """The bucket's cell with this fingerprint and digest, or -1."""
        for cell in range(bucket * _SLOTS, (bucket + 1) * _SLOTS):
            if self.marks[cell] == mark and (digest is None or self.content[cell][0] == digest):
                return cell
        return -1

    def find(self, digest: bytes) -> int:
        """The cell of a live digest, or -1."""
        mark, first, second = self._buckets(digest)
        cell = self._cell(first, mark, digest)
        return cell if cell >= 0 else self._cell(second, mark, digest)

    def entries(self) -> list[list]:
        """[digest, key, rows] of all live digests."""
        return [entry for entry in self.content if entry is not None]

    def add(self, digest: bytes, key, rows: int = 1) -> None:
        cell = self.find(digest)
        if cell < 0:
            self.size += 1
            self._insert([digest, key, rows])
            return
        entry = self.content[cell]
        if entry[1] is None or (key is not None and key > entry[1]):
            entry[1] = key
        entry[2] += rows

    def delete(self, digest: bytes) -> None:
        cell = self.find(digest)
        if cell >= 0:
            self.size -= 1
            self.marks[cell], self.content[cell] = 0, None

    def _insert(self, entry: list) -> None:
        waiting = [entry]
        while waiting:
            homeless = self._place(waiting.pop())
            if homeless is not None:
                # The filter overflows: build it anew from its content, twice as large.
                waiting += [*self.entries(), homeless]
                self._clear(self.bits + 1)

    def _place(self, entry: list) -> list | None:
        """Put an entry into one of its buckets; returns the one that finds no place, if any."""
        mark, *buckets = self._buckets(entry[0])
        cell = next((cell for cell in (self._cell(bucket, 0) for bucket in buckets) if cell >= 0), -1)
        bucket = buckets[1]
        for move in range(_MOVES):
            if cell >= 0:
                self.marks[cell], self.content[cell] = mark, entry
                return None
            moved = bucket * _SLOTS + move % _SLOTS
            self.marks[moved], mark = mark, self.marks[moved]
            self.content[moved], entry = entry, self.content[moved]
            bucket = self._other(bucket, mark)
            cell = self._cell(bucket, 0)
        return entry


def _index_rows(batches):
    """Combine (digest, key, rows) by digest; rows of 0 delete the digest."""
    index, schema = DigestIndex(), None

    def held():
        columns = zip(*index.entries())
        return pa.RecordBatch.from_arrays([pa.array(c, field.type) for c, field in zip(columns, schema)], schema=schema)

    for batch in batches:
        schema = batch.schema
        for digest, key, rows in zip(*(column.to_pylist() for column in batch.columns)):
            if rows:
                index.add(digest, key, rows)
            else:
                index.delete(digest)
    if index.size:
        yield held()


def _combine(batches):
    """Combine the rows of a task in bounded runs, so that no digest is frequent after it."""
    for batch in batches:
        for start in range(0, batch.num_rows, COMBINED_KEYS):
            yield from _index_rows([batch.slice(start, COMBINED_KEYS)])


def text_digests(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(digest, key) of each row; null texts count as empty."""
    return documents.select(F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)).alias("digest"), F.col(key).alias("key"))


def update_index(digests: DataFrame, index: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """(digest, key, rows) of all live digests: those of ``index`` without ``deleted``, then ``digests``."""
    schema = digests.withColumn("rows", F.lit(1).cast("long")).schema
    tasks = max(1, -(-digests.count() // KEYS_PER_TASK))
    changes = digests.withColumn("rows", F.lit(1).cast("long")).mapInArrow(_combine, schema).withColumn("step", F.lit(2))
    if index is not None:
        changes = changes.unionByName(index.withColumn("step", F.lit(0)))
    if deleted is not None:
        changes = changes.unionByName(deleted.select("digest", F.lit(None).alias("key"), F.lit(0).cast("long").alias("rows"), F.lit(1).alias("step")))
    return changes.repartition(tasks, "digest").sortWithinPartitions("step").drop("step").mapInArrow(_index_rows, schema)


def find_copies(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Which row of each group of equal texts stays: the one with the largest key.

    Returns ``key``, keep_id, group_size, kept and text_sha256 for every row.
    Null keys stay only in groups without any other.  Rows that share key and
    text are the same document and are marked alike.
    """
    checkpoint_root(documents.sparkSession)
    digests = text_digests(documents, key, text).checkpoint()
    live = update_index(digests).select("digest", F.col("key").alias("keep_id"), F.col("rows").alias("group_size"))
    found = digests.join(live, "digest").withColumn("kept", F.col("key").eqNullSafe(F.col("keep_id")))
    return found.select(F.col("key").alias(key), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``documents`` that stay, with all their columns, each once."""
    checkpoint_root(documents.sparkSession)
    live = update_index(text_digests(documents, key, text).checkpoint())
    marked = documents.select("*", F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)).alias("_digest"))
    staying = marked.join(live, marked["_digest"].eqNullSafe(live["digest"]) & marked[key].eqNullSafe(live["key"]), "left_semi")
    return staying.dropDuplicates(["_digest", key]).drop("_digest")


def run_exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each document, the one that stays of all with the same text."""
    return find_copies(read_table(spark, source_dir, "documents"))
