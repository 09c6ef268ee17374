"""Removal of word passages that repeat anywhere in a corpus.

Runs of a few words are the edges of a De Bruijn graph of the corpus.  Of those
in each window only the one with the smallest hash is kept, so about one word
in fifteen starts an edge, and equal windows always keep equal edges.  A first
exchange finds the edges that repeat; windows on any other edge are unique.  A
second one joins the other windows with their neighbours.  Where all that equal
a window have the same next one, and that one the same before it, the path does
not branch, and both are compacted into one.  At last the words of each compacted
path are read at their place in the text, and a third exchange compares digests
of them.  Only paths whose words repeat are removed.

Hashes travel as packed arrays, each at most once per group of documents, so a
passage found in a third of all documents weighs no more than any other.
"""

from __future__ import annotations

from functools import cached_property
from hashlib import blake2b
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.texts import distinct, is_among, partitions_for, read_table, rolling_hashes, span_hashes, text_blocks, word_spans

#: Words of an edge.
EDGE = 8
#: Text per group of documents and per range of hashes, in megabytes.
GROUP_MB, RANGE_MB = 4, 64
#: Stands for the neighbour of a window that has different ones.
BRANCHES = np.uint64((1 << 64) - 1)


def sliding(values: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """``pick`` over every run of ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[: len(values) - step], values[step:])
        done += step
    return values


class Windows:
    """All windows of a run of texts, and the edges that they lie on."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, window: int):
        self.data, self.offsets, self.window = data, offsets, window
        self.word_starts, self.word_ends, self.first = word_spans(data, offsets)
        self.words = span_hashes(data, self.word_starts, self.word_ends)
        row_end = np.repeat(self.first[1:], np.diff(self.first))
        self.starts = np.flatnonzero(np.arange(len(self.words)) + window <= row_end)
        #: Whether a window is the last or the first of its text.
        self.final = self.starts + window == row_end[self.starts]
        self.initial = _shifted(self.final, True)

    @cached_property
    def hashes(self) -> np.ndarray:
        return rolling_hashes(self.words, self.starts, self.starts + self.window)

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """The edge with the smallest hash in each window, and all places of such edges."""
        edge = min(EDGE, self.window)
        at = np.arange(max(0, len(self.words) - edge + 1))
        edges = rolling_hashes(self.words, at, at + edge)
        least = sliding(edges, self.window - edge + 1) if len(self.words) >= self.window else edges[:0]
        least = least[self.starts]
        # An edge is kept where it is the smallest of a window; it may occur there more than once.
        covered = np.flatnonzero(_covered(len(edges), self.starts, self.starts + self.window - edge + 1))
        return least, edges[covered][is_among(edges[covered], distinct(least))]

    def neighbours(self) -> np.ndarray:
        """Hashes of each window and of those one word before and after it in its text; 0 for none."""
        before, after = _shifted(self.hashes, 0), np.append(self.hashes[1:], np.uint64(0))[: len(self.hashes)]
        return np.stack([self.hashes, np.where(self.initial, np.uint64(0), before), np.where(self.final, np.uint64(0), after)])

    def paths(self, known: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last window of each nonbranching path of repeated windows."""
        if not len(known) or not len(self.hashes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(known, self.hashes), len(known) - 1)
        repeated = known[at] == self.hashes
        opens = repeated & (self.initial | ~_shifted(repeated, False) | (ends[at] & 1 > 0) | _shifted(ends[at] & 2 > 0, False))
        goes_on = np.append((repeated & ~opens)[1:], False)
        return np.flatnonzero(opens), np.flatnonzero(repeated & ~goes_on)

    def digests(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Digests of the words of paths, read at their place in the text."""
        raw = self.data.tobytes()
        spans = zip(self.word_starts[self.starts[first]].tolist(), self.word_ends[self.starts[last] + self.window - 1].tolist())
        return np.frombuffer(b"".join(blake2b(b" ".join(raw[a:b].split()), digest_size=8).digest() for a, b in spans), np.uint64)

    def removed(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Which words lie on the given paths."""
        return _covered(len(self.words), self.starts[first], self.starts[last] + self.window)


def _shifted(values: np.ndarray, before) -> np.ndarray:
    """The value before each one."""
    return np.concatenate([np.array([before], values.dtype), values[:-1]])[: len(values)]


def _covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in a run from start to end."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change)[:-1] > 0


def _agreed(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The value that all of a run share, for runs that start at ``at``; BRANCHES if they differ."""
    least = np.minimum.reduceat(values, at)
    return np.where(least == np.maximum.reduceat(values, at), least, BRANCHES)


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start in sorted ones."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)])


def _packed_table(group: int, hashes: np.ndarray, ranges: int) -> pa.Table:
    """The distinct hashes of a group, by ranges of them, and which of them repeat in it.

    ``hashes`` may have further rows with the neighbours of each hash.
    """
    rows = []
    if hashes.size:
        hashes = np.atleast_2d(hashes)
        hashes = hashes[:, np.argsort(hashes[0])] if len(hashes) > 1 else np.sort(hashes)
        at = _run_starts(hashes[0])
        twice = np.diff(np.append(at, hashes.shape[1])) > 1
        hashes = np.stack([hashes[0][at], *(_agreed(values, at) for values in hashes[1:])])
        bounds = np.append(np.searchsorted(hashes[0], np.array([k * ((1 << 64) // ranges) for k in range(ranges)], np.uint64)), len(at))
        rows = [(k, hashes[:, a:b].tobytes(), np.packbits(twice[a:b]).tobytes()) for k, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
    return pa.table({
        "group": pa.array([group] * len(rows), pa.int64()),
        "range": pa.array([r[0] for r in rows], pa.int64()),
        "hashes": pa.array([r[1] for r in rows], pa.binary()),
        "twice": pa.array([r[2] for r in rows], pa.binary()),
    })


def _find_repeated(table: pa.Table, width: int = 1) -> pa.Table:
    """For one range of hashes, those of each group that occur more than once anywhere.

    With neighbours (``width`` 3), ``ends`` tells where paths end: 1 if a hash
    follows different ones, 2 if different ones follow it.
    """
    if not table.num_rows:
        return pa.table({"group": pa.array([], pa.int64()), "hashes": pa.array([], pa.binary()), "ends": pa.array([], pa.binary())})
    parts = [np.frombuffer(v.as_buffer(), np.uint64).reshape(width, -1) for v in table["hashes"].combine_chunks()]
    twice = [np.unpackbits(np.frombuffer(v.as_buffer(), np.uint8), count=p.shape[1]).astype(bool) for v, p in zip(table["twice"].combine_chunks(), parts)]
    if width == 1:
        everything = np.sort(np.concatenate([*(p[0] for p in parts), *(p[0][t] for p, t in zip(parts, twice))]))
        repeated = distinct(everything[1:][everything[1:] == everything[:-1]])
        ends = np.zeros(len(repeated), np.uint8)
    else:
        everything = np.concatenate(parts, axis=1)
        order = np.argsort(everything[0])
        everything = everything[:, order]
        at = _run_starts(everything[0])
        again = (np.diff(np.append(at, len(order))) > 1) | np.logical_or.reduceat(np.concatenate(twice)[order], at)
        repeated = everything[0][at][again]
        before, after = ((_agreed(values, at) == BRANCHES)[again] for values in everything[1:])
        ends = before.astype(np.uint8) | after.astype(np.uint8) << 1
    found = [p[0][is_among(p[0], repeated)] for p in parts]
    return pa.table({
        "group": table["group"],
        "hashes": pa.array([p.tobytes() for p in found], pa.binary()),
        "ends": pa.array([ends[np.searchsorted(repeated, p)].tobytes() if width > 1 else None for p in found], pa.binary()),
    })


def _known(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All repeated hashes of a group, sorted, and where their paths end."""
    hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint64)
    ends = np.frombuffer(b"".join(table["ends"].drop_null().to_pylist()), np.uint8)
    order = np.argsort(hashes)
    return hashes[order], ends[order] if len(ends) else ends


def drop_repeated_passages(documents: DataFrame, window: int = 35, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word covered by a run of ``window`` words that starts anywhere else too.

    Returns ``key``, n_words, n_removed and kept_text, the other words joined by
    single spaces.  Null texts have no words, and an empty table gives no rows.
    Of equal passages none stays, and repeated rows count as different documents.
    """
    groups, ranges = partitions_for(documents, text, GROUP_MB), partitions_for(documents, text, RANGE_MB)
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.pmod(F.xxhash64(key, text), F.lit(groups)).alias("group"))
    packed = "group long, range long, hashes binary, twice binary"

    def windows(table: pa.Table):
        for _, data, offsets in text_blocks(table["text"].combine_chunks()):
            yield Windows(data, offsets, window)

    def edges(table: pa.Table) -> pa.Table:
        return _packed_table(table["group"][0].as_py(), np.concatenate([w.edges()[1] for w in windows(table)]), ranges)

    def windows_on_edges(table: pa.Table, repeated: pa.Table) -> pa.Table:
        if not table.num_rows or not repeated.num_rows:
            return _packed_table(0, np.zeros(0, np.uint64), ranges)
        known, _ = _known(repeated)
        found = [w.neighbours()[:, on] for w in windows(table) if (on := is_among(w.edges()[0], known)).any()]
        return _packed_table(table["group"][0].as_py(), np.concatenate(found or [np.zeros((3, 0), np.uint64)], axis=1), ranges)

    def path_digests(table: pa.Table, repeated: pa.Table) -> pa.Table:
        if not table.num_rows or not repeated.num_rows:
            return _packed_table(0, np.zeros(0, np.uint64), ranges)
        known = _known(repeated)
        return _packed_table(table["group"][0].as_py(), np.concatenate([w.digests(*w.paths(*known)) for w in windows(table)]), ranges)

    def clean(table: pa.Table, repeated: pa.Table) -> pa.Table:
        known, counts, kept = _known(repeated.filter(pc.is_valid(repeated["ends"]))), [], []
        verified, _ = _known(repeated.filter(pc.is_null(repeated["ends"])))
        for found in windows(table):
            first, last = found.paths(*known)
            same = is_among(found.digests(first, last), verified)
            removed, raw, offsets = found.removed(first[same], last[same]), found.data.tobytes(), found.offsets.tolist()
            for start, end, a, b in zip(offsets, offsets[1:], found.first.tolist(), found.first[1:].tolist()):
                words, gone = raw[start:end].split(), removed[a:b]
                counts.append((b - a, int(gone.sum())))
                kept.append(b" ".join(compress(words, (~gone).tolist()) if gone.any() else words).decode())
        return pa.table({"key": table["key"], "n_words": pa.array([c[0] for c in counts], pa.int64()), "n_removed": pa.array([c[1] for c in counts], pa.int64()), "kept_text": pa.array(kept, pa.string())})

    def repeats(df: DataFrame, width: int = 1) -> DataFrame:
        return df.groupBy("range").applyInArrow(lambda table: _find_repeated(table, width), "group long, hashes binary, ends binary")

    by_group = lambda df: df.groupBy("group")
    repeated_edges = repeats(by_group(rows).applyInArrow(edges, packed))
    path_windows = repeats(by_group(rows).cogroup(by_group(repeated_edges)).applyInArrow(windows_on_edges, packed), width=3)
    verified = repeats(by_group(rows).cogroup(by_group(path_windows)).applyInArrow(path_digests, packed))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, n_words long, n_removed long, kept_text string"
    return by_group(rows).cogroup(by_group(path_windows.unionByName(verified))).applyInArrow(clean, schema).withColumnRenamed("key", key)


def run_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document, how many repeat in passages, and a digest of the rest."""
    cleaned = drop_repeated_passages(read_table(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
