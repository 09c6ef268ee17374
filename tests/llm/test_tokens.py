import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablewright.llm.bpe import read_tokenizer
from tablewright.llm.packing import pack, plan_slots, stored_length
from tablewright.llm.token_count import count_tokens
from tablewright.llm.token_store import WaveletMatrix, read_tokens, write_tokens
from tablewright.llm.texts import read_table


def library_ids(content, texts):
    encoded = Tokenizer.from_str(content).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [np.array(e.ids, "<u4") for e in encoded]


@pytest.fixture(params=["odd", "long", "sf0.001"])
def documents(request, odd_documents, spark, data_root, alike_words):
    if request.param == "long":
        texts = [*alike_words, " ".join(alike_words), " ".join(f"word{k} {k * k}" for k in range(100_000)), None]
        return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return odd_documents if request.param == "odd" else read_table(spark, os.path.join(data_root, request.param), "documents")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_the_library(documents, name):
    content = read_tokenizer(name)
    rows = documents.select("doc_id", "text").collect()
    want = sorted((str(r[0]), len((r[1] or "").encode()), len(ids)) for r, ids in zip(rows, library_ids(content, [r[1] for r in rows])))
    assert sorted((str(r[0]), r[1], r[2]) for r in count_tokens(documents, content).collect()) == want


def test_packing_places_every_token_once(documents):
    content = read_tokenizer("byte_bpe_50k.json")
    rows = documents.select("doc_id", "text").collect()
    ids = {r[0]: np.append(own, 0).astype("<u4") for r, own in zip(rows, library_ids(content, [r[1] for r in rows]))}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in pack(documents, content).collect():
        own = ids[p["doc_id"]][p["start"] : p["start"] + p["length"]]
        assert (len(own), zlib.crc32(own), len(ids[p["doc_id"]])) == (p["length"], p["ids_crc32"], p["doc_tokens"])
        pieces[p["doc_id"]].append((p["start"], p["length"]))
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    assert pieces.keys() == ids.keys()
    for key, parts in [*pieces.items(), *sequences.items()]:
        end = 0
        for start, length in sorted(parts):
            assert start == end
            end += length
    used = [sum(length for _, length in parts) for parts in sequences.values()]
    assert max(used) <= 1024
    if len(used) > 100:
        assert sum(stored_length(u, 1024) for u in used) < 1.01 * sum(used)


def test_slots_cover_every_rank():
    histogram = {1024: 5, 992: 40, 512: 7, 96: 300, 31: 11, 1: 3}
    slots = plan_slots(histogram, 1024)
    assert set(slots[:, 0]) == set(histogram)
    assert len(plan_slots({}, 1024)) == 0


def test_wavelet_matrix_reads_counts_and_finds():
    ids = np.random.default_rng(3).integers(0, 50, 5000).astype(np.uint16)
    matrix = WaveletMatrix.build(ids, 6)
    assert (matrix.tokens() == ids).all()
    at = np.array([0, 4999, 17, 512, 511])
    assert (matrix.access(at) == ids[at]).all()
    assert matrix.count(7) == (ids == 7).sum() and matrix.count(7, 100, 900) == (ids[100:900] == 7).sum()
    assert (matrix.find(9, 50, 4000) == 50 + np.flatnonzero(ids[50:4000] == 9)).all()
    assert matrix.count(63) == 0 and len(matrix.find(63)) == 0


def test_stored_tokens_round_trip(documents, spark, tmp_path):
    content = read_tokenizer("word_bpe_49k.json")
    write_tokens(documents, content, str(tmp_path / "store"), end_id=2)
    found = sorted(read_tokens(spark, str(tmp_path / "store")).collect(), key=lambda r: r["start"])
    rows = sorted(documents.select("doc_id", "text").collect(), key=lambda r: -1 if r[0] is None else r[0])
    start = 0
    for row, stored, own in zip(rows, found, library_ids(content, [r[1] for r in rows]), strict=True):
        own = np.append(own, 2).astype("<u4")
        assert (stored["doc_id"], stored["start"], stored["n_tokens"], stored["ids_crc32"]) == (row[0], start, len(own), zlib.crc32(own))
        start += len(own)


def test_empty_tables(no_documents, spark, tmp_path):
    content = read_tokenizer("byte_bpe_50k.json")
    assert count_tokens(no_documents, content).count() == pack(no_documents, content).count() == 0
