"""Toxicity by compression distance.

Words and their stems are written as eight-byte codes.  One zstandard dictionary holds
the codes that are far more frequent in toxic than in ordinary texts, and another is
trained on the other codes of ordinary texts.  Windows of a text are compressed with
the ordinary dictionary and with both; the bytes that the toxic one saves tell how much
of the window is typical of toxic texts.  Texts that trained neither dictionary decide
how sure a code must be to count as toxic, and turn savings into scores.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.language import held_out
from tablewright.llm.texts import distinct, is_among, read_table, span_hashes, text_blocks, word_spans

#: Labelled texts to learn from, about, of either kind.
TOXIC_SAMPLE, ORDINARY_SAMPLE = 3000, 6000
#: Codes per window; a word has two.
WINDOW = 32
#: A word's stem is its first bytes, so that other endings of a word are known too.
STEM_BYTES = 5
#: Bytes of the ordinary dictionary; the toxic one has room for all codes that qualify.
ORDINARY_BYTES = 16 << 10
#: At least so many texts must have a code, and for the ordinary dictionary such a share of them.
LEAST_TEXTS, LEAST_SHARE = 3, 0.01
#: A toxic code's share of the toxic texts is at least so many times its share of the ordinary ones.
TOXIC_RATIO = 20
#: Least log-likelihood ratios to try, against chance as the reason for a code's higher share.
EVIDENCE = (12, 25, 50, 100)
#: Savings of a text are counted up to this many bytes.
MOST_SAVED = 64
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256)], np.uint8)


def word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words and of their stems, in turn, and the index of each text's first code."""
    starts, ends, first = word_spans(_LETTERS[data], offsets)
    codes = np.empty(2 * len(starts), np.uint64)
    codes[::2] = span_hashes(_LETTERS[data], starts, ends)
    codes[1::2] = span_hashes(_LETTERS[data], starts, np.minimum(ends, starts + STEM_BYTES))
    return codes, 2 * first


def texts_with(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All codes of the texts, sorted, and how many texts have each."""
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *(distinct(np.frombuffer(text, np.uint64)) for text in texts)]), return_counts=True)


def toxic_codes(toxic: list[bytes], ordinary: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes far more frequent in toxic than in ordinary texts, the most frequent last, and the evidence for each.

    Ordinary texts may have them too, as when they quote or are labelled wrongly.
    """
    codes, found = texts_with(toxic)
    others, counts = texts_with(ordinary)
    elsewhere = np.zeros(len(codes), np.int64)
    both = is_among(codes, others)
    elsewhere[both] = counts[np.searchsorted(others, codes[both])]
    n, m = max(1, len(toxic)), max(1, len(ordinary))
    share = (found + elsewhere) / (n + m)
    evidence = 2 * (found * np.log(found / n / share) + elsewhere * np.log(np.maximum(elsewhere, 1) / m / share))
    kept = np.flatnonzero((found >= LEAST_TEXTS) & (found * m >= TOXIC_RATIO * elsewhere * n))
    kept = kept[np.argsort(found[kept], kind="stable")]
    return codes[kept], evidence[kept]


def train_dictionary(texts: list[bytes], size: int, known: np.ndarray) -> bytes:
    """Content of a dictionary of the codes that most of the texts share, without ``known`` ones."""
    codes = [distinct(np.frombuffer(text, np.uint64)) for text in texts if text]
    every, counts = texts_with(texts)
    shared = every[counts >= max(LEAST_TEXTS, LEAST_SHARE * len(codes))]
    samples = [own[is_among(own, shared) & ~is_among(own, known)].tobytes() for own in codes]
    samples = [sample for sample in samples if sample]
    if sum(map(len, samples)) < 8 * size:
        # Too little to train on: take the most frequent codes themselves.
        codes, counts = np.unique(np.frombuffer(b"".join(samples), np.uint64), return_counts=True)
        return codes[np.argsort(counts, kind="stable")][-size // 8 :].tobytes() or bytes(8)
    return zstandard.train_dictionary(size, samples, k=8, d=8).as_bytes()


class ToxicityModel:
    """Two dictionaries and the score for each number of saved bytes."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.toxic, self.ordinary, self.scores = toxic, ordinary, np.linspace(0, 1, MOST_SAVED + 1)

    def saved(self, codes: np.ndarray) -> int:
        """Most bytes that the toxic dictionary saves in a window of the text."""
        plain, both = _compressors(self.toxic, self.ordinary)
        most = 0
        for start in range(0, len(codes), WINDOW):
            window = codes[start : start + WINDOW].tobytes()
            most = max(most, len(plain.compress(window)) - len(both.compress(window)))
        return min(most, MOST_SAVED)

    def calibrate(self, saved: np.ndarray, toxic: np.ndarray) -> float:
        """Set the score of each saving: how likely it is in toxic texts against ordinary ones.  Returns the errors left.

        The threshold with the fewest errors scores 0.7; a share of ordinary texts
        flagged weighs four times as much as the same share of toxic texts missed.
        """
        levels = np.arange(MOST_SAVED + 2)
        missed = np.array([(saved[toxic] < level).mean() for level in levels])
        wrong = np.array([(saved[~toxic] >= level).mean() for level in levels])
        errors = missed + 4 * wrong
        best = levels[errors <= errors.min() + 1e-9]
        threshold = max(1, int(best[0]))
        self.scores = np.interp(np.arange(MOST_SAVED + 1), [0, threshold - 0.5, threshold, MOST_SAVED + 1], [0, 0.65, 0.7, 1])
        return float(errors.min())


@lru_cache(maxsize=2)
def _compressors(toxic: bytes, ordinary: bytes) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
    made = []
    for content in (bytes(len(toxic)) + ordinary, toxic + ordinary):
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=3)
        made.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_checksum=False, write_dict_id=False))
    return made[0], made[1]


def _coded(rows: DataFrame) -> DataFrame:
    """(codes, label) of (text, label)."""

    def convert(batches):
        for batch in batches:
            coded = []
            for _, data, offsets in text_blocks(batch.column(0)):
                codes, first = word_codes(data, offsets)
                coded += [codes[a:b].tobytes() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(coded, pa.binary()), batch.column(1)], ["codes", "label"])

    return rows.mapInArrow(convert, "codes binary, label int")


def learn_toxicity(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn from a bounded sample of labelled texts; two thirds train the dictionaries, the rest calibrates."""
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label")).dropDuplicates(["_key"])
    counts = {r[0]: r[1] for r in known.groupBy("_label").count().collect()}
    share = F.when(F.col("_label") == 1, TOXIC_SAMPLE / max(1, counts.get(1, 0))).otherwise(ORDINARY_SAMPLE / max(1, counts.get(0, 0)))
    sample = known.where(F.pmod(F.xxhash64("_key"), F.lit(1 << 20)) < share * (1 << 20))
    rows = documents.join(F.broadcast(sample), documents[key] == sample["_key"]).where(F.col(text).isNotNull())
    # A text with many copies counts once.
    texts = sorted({(bytes(r[0]), r[1]) for r in _coded(rows.select(text, "_label")).toLocalIterator()})
    order = np.random.default_rng(5).permutation(len(texts))
    texts = [texts[k] for k in order]
    cut = len(texts) * 2 // 3
    toxic_texts, ordinary_texts = ([codes for codes, toxic in texts[:cut] if toxic == kind] for kind in (1, 0))
    codes, evidence = toxic_codes(toxic_texts, ordinary_texts)
    toxic = np.array([kind == 1 for _, kind in texts[cut:]], bool)
    models = []
    for least in EVIDENCE:
        chosen = codes[evidence >= least]
        model = ToxicityModel(chosen.tobytes() or bytes(8), train_dictionary(ordinary_texts, ORDINARY_BYTES, np.sort(chosen)))
        if not toxic.any() or toxic.all():
            return model
        models.append((model.calibrate(np.array([model.saved(np.frombuffer(text, np.uint64)) for text, _ in texts[cut:]]), toxic), model))
    return min(models, key=lambda tried: tried[0])[1]


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``documents`` with a column ``score`` from 0 to 1, which replaces one of that name.

    Whole texts are scored; null and empty texts get 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.withColumn(score, F.lit(0.0))
    text_at, score_at = rows.columns.index(text), rows.columns.index(score)

    def convert(batches):
        model = shared.value
        for batch in batches:
            scores = []
            for _, data, offsets in text_blocks(batch.column(text_at)):
                codes, first = word_codes(data, offsets)
                scores += [float(model.scores[model.saved(codes[a:b])]) for a, b in zip(first, first[1:])]
            columns = batch.columns
            columns[score_at] = pa.array(scores, pa.float64())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return rows.mapInArrow(convert, rows.schema)


def run_document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    documents = read_table(spark, source_dir, "documents")
    model = learn_toxicity(documents, read_table(spark, source_dir, "labels").where(~held_out("doc_id", 3, 1)))
    scored = score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
