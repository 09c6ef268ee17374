"""Vectorised work on the UTF-8 bytes of Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes that separate words: space and the control characters 0x09 to 0x0D.
SPACES = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]
#: Texts are taken in runs of about this many bytes, which bounds the arrays made for them.
BLOCK_BYTES = 1 << 18
#: What each UTF-8 byte counts as in a term: letters A to Z as small ones, other ASCII marks as a space.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))

_IS_SPACE = np.isin(np.arange(256), SPACES)
_BYTE_CODES = np.random.default_rng(35).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Hashes are polynomials at two places, in whole numbers modulo this prime.
_PRIME = (1 << 31) - 1
_PLACES = (1_203_793_651, 1_817_664_307)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet dataset ``name`` of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def partitions_for(df: DataFrame, column: str, megabytes: int = 16) -> int:
    """How many partitions hold ``column`` at about ``megabytes`` of text each."""
    total = df.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(1, -(-total // (megabytes << 20)))


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets in them) of runs of whole texts; nulls are empty.

    A run ends before BLOCK_BYTES unless it is one longer text.
    """
    column = column.fill_null("").cast(pa.large_binary())
    rows = len(column)
    if not rows:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + rows + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each row's first word (one more at the end)."""
    inner = np.zeros(len(data) + 2, bool)
    inner[1:-1] = ~_IS_SPACE[data]
    row_start = np.zeros(len(data) + 1, bool)
    row_start[offsets] = True
    starts = np.flatnonzero(inner[1:] & (~inner[:-1] | row_start))
    ends = np.flatnonzero(inner[:-1] & (~inner[1:] | row_start))
    return starts, ends, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    """Powers 0 to ``size`` - 1 of a number modulo the prime; ``size`` is a power of two."""
    powers = np.ones(1, np.uint64)
    while len(powers) < size:
        powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), _PRIME)) % np.uint64(_PRIME)])
    return powers.astype(np.uint32)


def rolling_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """62-bit hashes of the runs ``values[start:end]``, equal for equal runs wherever they lie.

    Each half of a hash comes from another half of the values, at a place of
    its own.  Sums modulo a prime leave no structure by which unequal runs
    could agree, as those modulo a power of two do.
    """
    size, prime = max(2 * BLOCK_BYTES, 1 << len(values).bit_length()), np.uint64(_PRIME)
    found = np.zeros(len(starts), np.uint64)
    totals = np.zeros(len(values) + 1, np.uint64)
    for half, place in enumerate(_PLACES):
        terms = values >> np.uint64(31 * half)
        terms &= prime
        terms *= _powers(place, size)[: len(values)]
        # The prime is 2^31 - 1, so the upper bits count as much as the lower ones.
        upper = terms >> np.uint64(31)
        terms &= prime
        terms += upper
        np.cumsum(terms, out=totals[1:])
        runs = totals[ends]
        runs -= totals[starts]
        runs %= prime
        runs *= _powers(pow(place, -1, _PRIME), size)[starts]
        runs %= prime
        found <<= np.uint64(31)
        found |= runs
    return mix(found)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans."""
    return rolling_hashes(_BYTE_CODES[data], starts, ends)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def is_among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every run, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
