"""Token counts of whole texts without encoding them.

It is worked out once which strings of the vocabulary encode alone as one
token.  A word part found among them counts one; only the others are merged,
each distinct word once per worker.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.bpe import WordEncoder, WordTable, byte_letters, read_tokenizer, token_blocks
from tablewright.llm.texts import read_table


def single_tokens(content: str) -> frozenset[str]:
    """Vocabulary strings that are one word part and encode alone as one token."""
    encoder, letters = WordEncoder(content), byte_letters()
    model = json.loads(content)["model"]
    suffix = model["end_of_word_suffix"] or ""
    strings = []
    for token in model["vocab"]:
        if token.endswith(suffix) and all(c in letters for c in token.removesuffix(suffix)):
            text = bytes(letters[c] for c in token.removesuffix(suffix)).decode("utf-8", "replace")
            if encoder.plain(text) and encoder.pieces(text) == [text]:
                strings.append(text)
    encoded = encoder.library.encode_batch_fast(strings, add_special_tokens=False)
    return frozenset(text for text, tokens in zip(strings, encoded) if len(tokens.ids) == 1)


@lru_cache(maxsize=2)
def _count_table(content: str, singles: frozenset[str]) -> WordTable:
    encoder = WordEncoder(content)

    def counts(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = encoder.all_plain(words)
        pieces = [encoder.pieces(word) if ok else [] for word, ok in zip(words, plain)]
        rest = list({piece for parts in pieces for piece in parts if piece not in singles})
        merged = dict(zip(rest, encoder.merge([[piece] for piece in rest])[1].tolist()))
        library = iter(encoder.library.encode_batch_fast([w for w, ok in zip(words, plain) if not ok], add_special_tokens=False))
        found = [sum([merged.get(piece, 1) for piece in parts]) if ok else len(next(library).ids) for ok, parts in zip(plain, pieces)]
        return np.array(found, np.uint32), np.ones(len(found), np.int64)

    return WordTable(counts)


def count_tokens(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, UTF-8 bytes and tokens of each row's text; ``tokenizer`` is the file's content.

    One row per input row, repeated ones too.  Null and empty texts have no
    tokens.  Other columns are left out, so their names can't clash.
    """
    shared = documents.sparkSession.sparkContext.broadcast((tokenizer, single_tokens(tokenizer)))

    def count(batches):
        table = _count_table(*shared.value)
        for batch in batches:
            totals = [np.zeros(0, np.int64)]
            for _, before, counts in token_blocks(batch.column(1), table):
                totals.append(np.diff(np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])[before]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(np.concatenate(totals))], ["key", "n_bytes", "n_tokens"])

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    counted = rows.mapInArrow(count, f"key {rows.schema['key'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("key", key)


def run_document_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens per document, and whether it is over a context limit."""
    counted = count_tokens(read_table(spark, source_dir, "documents"), read_tokenizer("byte_bpe_50k.json", tokenizer_dir))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
