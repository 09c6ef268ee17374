"""Search of benchmark questions and answers in a corpus.

All runs of ten words of the benchmark, normalised, form one Aho-Corasick
automaton that scans every normalised text once.  Matches are counted in words
and mapped back to places in the original text.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.texts import TERM_BYTES, read_table
from tablewright.sources.warehouse import checkpoint_root

#: Benchmark text per automaton; a larger benchmark is scanned for in several jobs.
AUTOMATON_BYTES = 1 << 20
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SPAN = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def window_automaton(items: list[tuple[str, str]], window: int) -> ahocorasick.Automaton:
    """Automaton of the items' windows; a match gives its words and the items that have it."""
    found: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = normal_words(text)
        for start in range(max(1, len(words) - window + 1) if words else 0):
            part = words[start : start + window]
            found.setdefault(" " + b" ".join(part).decode("latin-1") + " ", (len(part), set()))[1].add(item)
    automaton = ahocorasick.Automaton()
    for pattern, value in found.items():
        automaton.add_word(pattern, value)
    automaton.make_automaton()
    return automaton


def find_windows(automaton: ahocorasick.Automaton, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
    """Runs (first word, word after the last) covered by windows, and the items found."""
    runs, items = [], set()
    if len(automaton) and words:
        ends = None
        for end, (length, owners) in automaton.iter(" " + b" ".join(words).decode("latin-1") + " "):
            if ends is None:
                ends = np.cumsum([1 + len(word) for word in words])
            last = int(np.searchsorted(ends, end)) + 1
            items |= owners
            if runs and last - length <= runs[-1][1]:
                runs[-1] = (min(runs[-1][0], last - length), last)
            else:
                runs.append((last - length, last))
    return runs, items


def merge_runs(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], last))
        else:
            merged.append((first, last))
    return merged


def _benchmark_parts(items: DataFrame) -> Iterator[list[tuple[str, str]]]:
    part, size = [], 0
    for item, text in items.toLocalIterator():
        if size and size + len(text) > AUTOMATON_BYTES:
            yield part
            part, size = [], 0
        part.append((item, text))
        size += len(text)
    yield part


def find_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = 10, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents' columns plus ``_found``: words, places of benchmark text and the items found.

    ``_found`` holds n_words, runs (covered words), places (first character and
    the one after the last of each run in the original text) and items.  Null
    texts have no words, and items without words are never found.  A column
    ``_found`` of the documents is replaced.  An empty table gives no rows, and
    an empty benchmark finds nothing.
    """
    spark, folder = documents.sparkSession, f"{checkpoint_root(documents.sparkSession)}/scanned-{uuid.uuid4().hex}"
    spans = "array<struct<first: long, last: long>>"
    rows = documents.drop("_found").withColumn("_found", F.lit(None).cast(f"struct<n_words: long, runs: {spans}, places: {spans}, items: array<string>>"))
    at = rows.columns.index(text)
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")), F.coalesce(F.col(item_text), F.lit("")))
    for number, part in enumerate(_benchmark_parts(items)):
        if number:
            # One job scans for each part, so that no task holds several automata.
            rows.write.parquet(f"{folder}/{number}")
            rows = spark.read.schema(rows.schema).parquet(f"{folder}/{number}")
        shared = spark.sparkContext.broadcast(part)

        def scan(batches, shared=shared):
            automaton = window_automaton(shared.value, window)
            for batch in batches:
                found = []
                for value, before in zip(batch.column(at), batch.column(batch.num_columns - 1).to_pylist()):
                    value = value.as_py() or ""
                    words = normal_words(value)
                    runs, items = find_windows(automaton, words)
                    if before:
                        runs += [(r["first"], r["last"]) for r in before["runs"]]
                        items |= set(before["items"])
                    runs = merge_runs(runs)
                    spans = [m.span() for m in WORD.finditer(value)] if runs else []
                    places = [(spans[a][0], spans[b - 1][1]) for a, b in runs]
                    found.append((len(words), [dict(first=a, last=b) for a, b in runs], [dict(first=a, last=b) for a, b in places], sorted(items)))
                n, runs, places, items = zip(*found) if found else ([], [], [], [])
                column = pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(runs, _SPAN), pa.array(places, _SPAN), pa.array(items, pa.list_(pa.string()))], ["n_words", "runs", "places", "items"])
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], column], batch.schema.names)

        rows = rows.mapInArrow(scan, rows.schema)
    return rows


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents in which no benchmark text is found."""
    return find_benchmark(documents, benchmark, window, key, text).where(F.size("_found.items") == 0).drop("_found")


def run_benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that repeat benchmark text, and a digest of the items they are from."""
    documents, benchmark = (read_table(spark, source_dir, name) for name in ("documents", "benchmark"))
    found = find_benchmark(documents.select("doc_id", "text"), benchmark).select("doc_id", "_found.*")
    hit = F.aggregate("runs", F.lit(0).cast("long"), lambda total, run: total + run["last"] - run["first"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
