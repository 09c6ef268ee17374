import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tablewright.operators.components import connected_components
from tablewright.llm import substring_dedup
from tablewright.llm.exact_dedup import DigestIndex, drop_copies, find_copies, text_digests, update_index
from tablewright.llm.near_dedup import covering_masks, drop_near_copies, find_near_copies
from tablewright.llm.substring_dedup import Windows, drop_repeated_passages

COLUMNS = "doc_id long, text string"


def test_copies_match_brute_force(odd_documents):
    rows = odd_documents.select("doc_id", "text").collect()
    for r in find_copies(odd_documents).collect():
        own = next(t or "" for k, t in rows if k == r["doc_id"])
        group = [k for k, t in rows if (t or "") == own]
        keep = max((k for k in group if k is not None), default=None)
        assert (r["keep_id"], r["group_size"], r["kept"]) == (keep, len(group), r["doc_id"] == keep)
        assert r["text_sha256"] == hashlib.sha256(own.encode()).hexdigest()
    kept = drop_copies(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted((r["text"] or "") for r in kept.collect()) == sorted({t or "" for _, t in rows})


def test_repeated_rows_stay_once(spark):
    assert drop_copies(spark.createDataFrame([(1, "a"), (1, "a"), (0, "a")], COLUMNS)).collect() == [(1, "a")]


def test_index_grows_and_forgets():
    digests = [hashlib.sha256(str(k).encode()).digest() for k in range(5000)]
    index = DigestIndex()
    for key, digest in enumerate(digests):
        index.add(digest, key)
        index.add(digest, key - 1)
    assert index.bits > 8 and index.size == 5000
    assert sorted(map(tuple, index.entries())) == sorted((digest, key, 2) for key, digest in enumerate(digests))
    for digest in digests[:2500]:
        index.delete(digest)
        index.delete(digest)
    assert index.size == 2500 and all(index.find(digest) >= 0 for digest in digests[2500:])
    assert all(index.find(digest) < 0 for digest in digests[:2500])
    index.add(digests[0], None)
    assert index.content[index.find(digests[0])] == [digests[0], None, 1]


def test_equal_fingerprints_are_told_apart_by_their_digests():
    """Digests made up to share their fingerprint and buckets, as many as two buckets hold."""
    digests = [bytes(10) + bytes([k]) * 22 for k in range(8)]
    index = DigestIndex()
    for key, digest in enumerate(digests):
        assert index.find(digest) < 0
        index.add(digest, key)
    assert index.bits == 8 and [index.content[index.find(digest)][1] for digest in digests] == list(range(8))


def test_index_takes_inserts_and_deletes(spark):
    first = text_digests(spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], COLUMNS))
    second = text_digests(spark.createDataFrame([(4, "b"), (5, "c")], COLUMNS))
    index = update_index(second, update_index(first), deleted=first.where("key = 1"))
    assert sorted((r["key"], r["rows"]) for r in index.collect()) == [(4, 3), (5, 1)]


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_copies_match_brute_force(spark, odd_documents):
    base = [f"w{k % 97}" for k in range(400)]
    rows = [(100 + k, " ".join(base[: 400 - k])) for k in range(40)]
    documents = odd_documents.select("doc_id", "text").where("doc_id IS NOT NULL").unionByName(spark.createDataFrame(rows, COLUMNS))
    marks = {r["doc_id"]: brute_fingerprint(r["text"]) for r in documents.collect()}
    group = {key: key for key in marks}
    for _ in marks:
        for a in marks:
            group[a] = min(group[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 2)
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in find_near_copies(documents).collect()}
    assert found == {key: (f"{marks[key]:016x}", group[key]) for key in marks}
    assert {r["doc_id"] for r in drop_near_copies(documents).collect()} == set(group.values())


def test_masks_cover_every_pair_of_bits():
    masks = covering_masks()
    assert all(any(not mask >> a & 1 and not mask >> b & 1 for mask in masks) for a in range(64) for b in range(64))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(k, 0) for k in range(61)} | {(100, 100), (101, 100)}


def check_passages(documents, window):
    """Compare with windows counted one by one."""
    words = {r["doc_id"]: re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "") for r in documents.collect()}
    seen = Counter(tuple(w[k : k + window]) for w in words.values() for k in range(len(w) - window + 1))
    for r in drop_repeated_passages(documents, window).collect():
        own = words[r["doc_id"]]
        gone = {k + j for k in range(len(own) - window + 1) if seen[tuple(own[k : k + window])] > 1 for j in range(window)}
        assert (r["n_words"], r["n_removed"]) == (len(own), len(gone))
        assert r["kept_text"] == " ".join(w for k, w in enumerate(own) if k not in gone)


@pytest.mark.parametrize("window", [3, 12])
def test_repeated_passages_match_brute_force(spark, odd_documents, window):
    texts = ["a b a b a b a b a b a b a b a b", " ".join(f"w{k}" for k in range(60)), "x " + " ".join(f"w{k}" for k in range(20, 45)) + "  y", "q " * 50, "a b c"]
    check_passages(odd_documents.select("doc_id", "text").unionByName(spark.createDataFrame([(100 + k, t) for k, t in enumerate(texts)], COLUMNS)), window)


def test_branching_passages_over_many_groups(spark, monkeypatch):
    """Copies that are cut and changed anywhere, dealt over several groups and ranges of hashes."""
    monkeypatch.setattr(substring_dedup, "partitions_for", lambda *_: 5)
    draw = random.Random(8)
    base, texts = [f"w{draw.randrange(300)}" for _ in range(200)], []
    for k in range(60):
        own = base[draw.randrange(60) : draw.randrange(80, 200)]
        own[draw.randrange(len(own))] = f"other{k % 7}"
        texts.append((k, "\t ".join(own) if k % 2 else " ".join(own)))
    check_passages(spark.createDataFrame(texts, COLUMNS), 9)


def test_paths_with_equal_hashes_are_told_apart_by_their_words():
    texts = [Windows(np.frombuffer(text, np.uint8), np.array([0, len(text)]), 3) for text in (b"a b c d e", b"a b  c d e", b"a b c d f")]
    for windows in texts:
        windows.hashes = texts[0].hashes
    paths = [w.paths(np.sort(texts[0].hashes), np.zeros(3, np.uint8)) for w in texts]
    assert [(first.tolist(), last.tolist()) for first, last in paths] == [([0], [2])] * 3
    same, spaced, other = (w.digests(*path).tolist() for w, path in zip(texts, paths))
    assert same == spaced != other


def test_empty_tables(no_documents):
    for found in (find_copies(no_documents), drop_copies(no_documents), find_near_copies(no_documents), drop_repeated_passages(no_documents)):
        assert found.count() == 0


def test_passages_of_alike_words_stay(spark, alike_words):
    documents = spark.createDataFrame([(k, " ".join([word] * 5 + [f"end{k}"])) for k, word in enumerate(alike_words)], COLUMNS)
    assert {r["n_removed"] for r in drop_repeated_passages(documents, 5).collect()} == {0}


def test_one_very_long_text(spark):
    """A text of several blocks, that holds the same passage near both ends, and a short one with it."""
    passage = " ".join(f"p{k}" for k in range(40))
    text = f"{passage} " + " ".join(f"w{k}" for k in range(400_000)) + f" {passage}"
    documents = spark.createDataFrame([(1, text), (2, text), (3, f"x {passage} y"), (4, text + " z")], COLUMNS).where("doc_id <> 2")
    found = {r["doc_id"]: (r["n_words"], r["n_removed"]) for r in drop_repeated_passages(documents).collect()}
    assert found == {1: (400_080, 400_080), 3: (42, 40), 4: (400_081, 400_080)}
    assert {r["doc_id"]: r["keep_id"] for r in find_copies(documents).collect()} == {1: 1, 3: 3, 4: 4}
