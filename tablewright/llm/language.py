"""Language identification in two steps: the family first, then the language in it.

Both steps are linear support vector machines on the byte trigrams of the
text.  Families are told apart one against the rest, and close languages within
a family one against one.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.texts import read_table, text_blocks

#: Languages by family; any other language is a family of its own.
FAMILIES = {
    "germanic": ["da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}
#: Texts to learn from, for each language, about.
SAMPLE_PER_LANGUAGE = 600
#: Bytes of a text that are learned from, which bounds what reaches the driver.
SAMPLE_BYTES = 1 << 18
FEATURES = 1 << 16
EPOCHS = 12
UNKNOWN = "und"


def trigrams(data: np.ndarray) -> np.ndarray:
    """Feature number of each byte trigram, with ASCII letters lower-cased."""
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    mixed = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)
    return (mixed >> np.uint32(16)).astype(np.int64)


def train_svm(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> np.ndarray:
    """Averaged weights of a linear SVM (stochastic subgradient steps) on unit-length sparse rows."""
    weights, total = np.zeros(FEATURES), np.zeros(FEATURES)
    share = np.where(labels > 0, (labels < 0).sum(), (labels > 0).sum()) * 2 / len(labels)
    order, steps = np.random.default_rng(7), 0
    for _ in range(EPOCHS):
        for row in order.permutation(len(texts)):
            ids, values = texts[row]
            if labels[row] * (weights[ids] @ values) < 1:
                weights[ids] += 0.5 * share[row] * labels[row] * values
        steps += 1
        total += weights
    return total / steps


class LanguageModel:
    """Family machines and the machines for pairs of languages within each family."""

    def __init__(self, rows: list[tuple[str, bytes]]):
        family_of = {language: family for family, members in FAMILIES.items() for language in members}
        texts = []
        for _, text in rows:
            counts = np.bincount(trigrams(np.frombuffer(text, np.uint8)), minlength=FEATURES) if len(text) > 2 else np.zeros(FEATURES)
            ids = np.flatnonzero(counts)
            texts.append((ids, counts[ids] / max(1.0, np.sqrt(counts[ids] @ counts[ids]))))
        languages = np.array([language for language, _ in rows])
        families = np.array([family_of.get(language, language) for language in languages])
        self.families = sorted(set(families))
        self.members = {family: sorted(set(languages[families == family])) for family in self.families}
        self.family_weights = [train_svm(texts, np.where(families == family, 1, -1)) for family in self.families[: None if len(self.families) > 2 else 1]]
        if len(self.families) == 1:
            self.family_weights = []
        self.pair_weights = {}
        for members in self.members.values():
            for first, second in combinations(members, 2):
                own = np.flatnonzero((languages == first) | (languages == second))
                self.pair_weights[first, second] = train_svm([texts[k] for k in own], np.where(languages[own] == first, 1, -1))

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[str, float]]:
        """(language, score) of each text."""
        if not self.families:
            return [(UNKNOWN, 0.0)] * (len(offsets) - 1)
        grams = trigrams(data) if len(data) > 2 else np.zeros(0, np.int64)
        first = np.minimum(offsets[:-1], len(grams))
        last = np.maximum(first, np.minimum(offsets[1:] - 2, len(grams)))

        def margins(weights: np.ndarray) -> np.ndarray:
            totals = np.concatenate([[0], np.cumsum(weights[grams])])
            return (totals[last] - totals[first]) / np.sqrt(np.maximum(1, last - first))

        family = [margins(weights) for weights in self.family_weights]
        family = [family[0], -family[0]] if len(family) == 1 else family or [np.ones(len(first))]
        pairs = {pair: margins(weights) for pair, weights in self.pair_weights.items()}
        found = []
        for row, values in enumerate(zip(*family)):
            best = int(np.argmax(values))
            members, wins, margin = self.members[self.families[best]], Counter(), float(values[best])
            for pair in combinations(members, 2):
                value = pairs[pair][row]
                wins[pair[int(value < 0)]] += 1 + 1e-6 * abs(value)
            language = max(members, key=lambda member: wins[member])
            margin = min([margin, *(abs(pairs[pair][row]) for pair in combinations(members, 2) if language in pair)])
            found.append((language, float(1 / (1 + np.exp(-min(50.0, margin))))))
        return found


def learn_languages(labelled: DataFrame, language: str = "lang", text: str = "text", key: str = "doc_id") -> LanguageModel:
    """Learn from about SAMPLE_PER_LANGUAGE texts of each language, chosen by a hash of ``key``.

    Of each text the first SAMPLE_BYTES are learned from.  Without labelled
    texts the model knows no language, and every text is ``und``.
    """
    rows = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(language).count().collect()}
    if not counts:
        return LanguageModel([])
    share = F.coalesce(*(F.when(F.col(language) == name, F.lit(SAMPLE_PER_LANGUAGE / count)) for name, count in counts.items()))
    sample = rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share * (1 << 20))
    return LanguageModel(sorted((r[0], bytes(r[1])) for r in sample.select(language, F.substring(F.col(text).cast("binary"), 1, SAMPLE_BYTES)).toLocalIterator()))


def identify_languages(documents: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, lang_pred and score of each row; ``und`` with score 0 for texts without a letter."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches):
        for batch in batches:
            column = batch.column(1)
            letters = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_pylist()
            found = [pair for _, data, offsets in text_blocks(column) for pair in shared.value.predict(data, offsets)]
            found = [pair if ok else (UNKNOWN, 0.0) for pair, ok in zip(found, letters)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([p[0] for p in found], pa.string()), pa.array([p[1] for p in found], pa.float64())], ["key", "lang_pred", "score"])

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(identify, f"key {rows.schema['key'].dataType.simpleString()}, lang_pred string, score double").withColumnRenamed("key", key)


def held_out(key: str, parts: int, part: int):
    """Whether a row is kept from learning, by the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts == part


def run_document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, source_dir, "documents")
    model = learn_languages(documents.where(~held_out("doc_id", 5, 0)))
    return identify_languages(documents, model).select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "lang_pred", "score")
