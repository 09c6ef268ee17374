"""Vector search, lexical search and clustering against plain versions of the same results."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest

from tablewright.llm import clustering, lexical_search, vector_search

VECTORS = "vec_id long, embedding array<float>, score string"


@pytest.fixture(scope="module")
def odd_vectors(spark):
    """Made-up vectors: large and tiny components, many copies, and rows that take no part."""
    rng = np.random.default_rng(7)
    values = rng.normal(size=(300, 6)) * np.array([1, 1, 0.01, 30, 1, 0])
    values[200:] = values[200]
    rows = [(k, v, "x") for k, v in enumerate(values.tolist())]
    unusable = [None, [], [1.0] * 5, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6]
    rows += [(1000 + k, v, None) for k, v in enumerate(unusable)] + [rows[0]]
    return spark.createDataFrame(rows, VECTORS)


def usable(df, dims, scale):
    rows = [(r.vec_id, r.embedding) for r in df.collect() if r.embedding and len(r.embedding) == dims]
    rows = [(i, v) for i, v in rows if all(x is not None and math.isfinite(x) for x in v)]
    return [(i, [math.floor(scale * x) for x in v]) for i, v in rows]


def best_products(df, dims, k, chosen):
    rows, found = usable(df, dims, 256), set()
    for query, q in rows:
        if query % chosen == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in rows if i != query)
            found |= {(query, n + 1, i, -score) for n, (score, i) in enumerate(scores[:k])}
    return found


def test_largest_products_of_odd_vectors(spark, odd_vectors):
    got = vector_search.search_largest_products(odd_vectors, odd_vectors.where("vec_id % 3 = 0"), k=4)
    assert {tuple(r) for r in got.collect()} == best_products(odd_vectors, 6, 4, 3)


def test_largest_products_in_several_blocks(spark, sf0001, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 70)
    monkeypatch.setattr(vector_search, "PART_ROWS", 4)
    vectors = spark.read.parquet(f"{sf0001}/embeddings.parquet")
    got = vector_search.run_largest_products(spark, sf0001)
    assert {tuple(r) for r in got.collect()} == best_products(vectors, 64, 5, 50)


def test_fewer_vectors_than_wanted(spark, odd_vectors):
    few = odd_vectors.where("vec_id BETWEEN 1 AND 3")
    assert vector_search.search_largest_products(few, few).count() == 6
    assert vector_search.search_largest_products(few.limit(0), few).count() == 0
    assert vector_search.search_largest_products(few, few.limit(0)).count() == 0


@pytest.mark.parametrize("bound", [-3, 0, 1, 9, 10, 500])
def test_slices_compare_like_numbers(bound):
    numbers = np.array([0, 9, 10, 10, 3, 1000, 77], np.uint64)
    total = [np.packbits((numbers >> np.uint64(p) & np.uint64(1)).astype(bool), bitorder="little") for p in range(10)]
    total = [np.frombuffer(t.tobytes().ljust(8, b"\0"), np.uint64) for t in total]
    live = np.array([127], np.uint64)
    reached = vector_search.at_least(total, bound, live)[0]
    assert [bool(int(reached) >> k & 1) for k in range(7)] == [n >= bound for n in numbers.tolist()]
    assert [vector_search.kth_largest(total, live, k) for k in range(1, 9)] == [1000, 77, 10, 10, 9, 3, 0, 0]


def ranked(documents, items, k):
    """The documented score of every document and item, computed one by one."""
    term = re.compile(lexical_search.TERM)
    words = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in term.findall(text or "")]
    counts = [(r.doc_id, Counter(words(r.text))) for r in documents]
    total, every = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    wanted, found = {}, set()
    for r in items:
        wanted.setdefault(r.item_id, set()).update(words(r.text))
    for item, terms in wanted.items():
        scores = []
        for doc, c in counts:
            m = 10 + 90 * sum(c.values()) * total // max(1, every)
            gains = (math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t])
            scores.append((-sum(gains), math.inf if doc is None else doc))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        found |= {(item, n + 1, None if doc == math.inf else doc, -score) for n, (score, doc) in enumerate(best)}
    return found


def test_best_documents_match_one_by_one_scores(spark, sf0001):
    documents, items = (spark.read.parquet(f"{sf0001}/{name}.parquet").collect() for name in ("documents", "benchmark"))
    assert {tuple(r) for r in lexical_search.run_best_documents(spark, sf0001).collect()} == ranked(documents, items, 10)


def test_best_documents_of_odd_texts(spark, odd_documents, monkeypatch):
    """Items made up for the test: repeated ids and rows, nulls, and terms in other scripts and cases."""
    texts = [(1, "A b C"), (1, "a B"), (1, "a B"), (2, None), (3, "ΑΣ テキスト naïve"), (None, "x z"), (4, "unheard")]
    items = spark.createDataFrame(texts, "item_id long, text string")
    expected = ranked(odd_documents.collect(), items.collect(), 3)
    for size in (lexical_search.INDEX_TERMS, 2):
        monkeypatch.setattr(lexical_search, "INDEX_TERMS", size)
        assert {tuple(r) for r in lexical_search.search_items(odd_documents, items, k=3).collect()} == expected


def test_best_documents_without_any(spark, odd_documents, no_documents):
    items = spark.createDataFrame([("one", "a b")], "item_id string, text string")
    assert lexical_search.search_items(no_documents, items).count() == 0
    assert lexical_search.search_items(odd_documents, items.limit(0)).count() == 0
    assert {r.item_id for r in lexical_search.search_items(odd_documents, items).collect()} == {"one"}


def clustered(rows, k, rounds):
    """Assignments, with every distance computed, as {id: (cluster, distance)}."""
    first = sorted(rows, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids = [v for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in rows:
            members.setdefault(nearest(v)[1], []).append(v)
        for n, own in members.items():
            centroids[n] = [sum(c) // len(own) for c in zip(*own)]
    return sorted((i, nearest(v)[1], nearest(v)[0], centroids[nearest(v)[1]]) for i, v in rows)


def test_clusters_match_all_distances(spark, odd_vectors, sf0001):
    got = clustering.cluster_vectors(odd_vectors, dims=6, k=5, rounds=4).select("vec_id", "cluster", "distance", "centroid")
    assert sorted(map(tuple, got.collect())) == clustered(usable(odd_vectors, 6, 1024), 5, 4)
    vectors = spark.read.parquet(f"{sf0001}/embeddings.parquet")
    expected = clustered(usable(vectors, 64, 1024), 8, 10)
    got = clustering.run_vector_clusters(spark, sf0001).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == [e[:3] for e in expected]
    assert {r.inertia for r in got} == {sum(e[2] for e in expected)}
    digests = {e[1]: hashlib.sha256(",".join(map(str, e[3])).encode()).hexdigest() for e in expected}
    assert {(r.cluster, r.cluster_inertia, r.centroid_sha256) for r in got} == {
        (n, sum(e[2] for e in expected if e[1] == n), digest) for n, digest in digests.items()
    }


def test_clusters_of_few_or_no_vectors(spark, odd_vectors):
    few = odd_vectors.where("vec_id BETWEEN 1 AND 3")
    assert {(r.distance, r.inertia) for r in clustering.cluster_vectors(few, dims=6).collect()} == {(0, 0)}
    assert clustering.cluster_vectors(few.limit(0), dims=6).count() == 0
