import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewright.llm import decontaminate
from tablewright.llm.decontaminate import drop_contaminated, find_benchmark
from tablewright.llm.language import identify_languages, learn_languages, run_document_languages
from tablewright.llm.preferences import TURN_END, format_preferences
from tablewright.llm.texts import read_table
from tablewright.llm.toxicity import learn_toxicity, run_document_toxicity, score_toxicity


def test_benchmark_text_is_found_at_its_place(spark, odd_documents):
    question = "What is the Capital of France, and how many people live in it today?"
    texts = [(100, f"Intro: {question.upper()} Paris"), (101, "what is the capital of france and"), (102, "Short   answer!"), (103, "shorts answer")]
    documents = odd_documents.select("doc_id", "text").unionByName(spark.createDataFrame(texts, "doc_id long, text string"))
    items = spark.createDataFrame([(1, question), (2, "short answer"), (3, None), (4, "...")], "item_id long, text string")
    found = {r["doc_id"]: r["_found"] for r in find_benchmark(documents, items).where("size(_found.items) > 0").collect()}
    assert {key: value["items"] for key, value in found.items()} == {100: ["1"], 102: ["2"]}
    place = found[100]["places"][0]
    assert texts[0][1][place["first"] : place["last"]] == question.upper().rstrip("?")
    assert drop_contaminated(documents, items).count() == documents.count() - 2
    assert drop_contaminated(documents, items.limit(0)).count() == documents.count()


def test_languages_of_held_out_documents(spark, sf001, odd_documents, no_documents):
    truth = read_table(spark, sf001, "documents").select("doc_id", "lang")
    right = run_document_languages(spark, sf001).where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    model = learn_languages(read_table(spark, sf001, "documents"))
    found = {r["doc_id"]: r for r in identify_languages(odd_documents, model).collect()}
    assert len(found) == odd_documents.count() and all(0 <= r["score"] <= 1 for r in found.values())
    assert found[0]["lang_pred"] == found[1]["lang_pred"] == "und" != found[7]["lang_pred"]
    assert identify_languages(no_documents, model).count() == 0


def test_toxicity_of_held_out_documents(spark, data_root, odd_documents, no_documents):
    folder = os.path.join(data_root, "sf0.1")
    labels = read_table(spark, folder, "labels")
    rates = {r[0]: r[1] for r in run_document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted")).collect()}
    # Some 200 toxic texts are learned from here.
    assert rates[1] > 0.8 and rates[0] < 0.02
    model = learn_toxicity(read_table(spark, folder, "documents"), labels)
    scored = score_toxicity(odd_documents, model)
    assert scored.columns == odd_documents.columns and scored.where("score BETWEEN 0 AND 0.7").count() == odd_documents.count()
    assert score_toxicity(no_documents, model).count() == 0


@pytest.mark.parametrize("words, quoting", [(10, 40), (400, 0)])
def test_toxic_words_may_be_quoted_and_many(spark, words, quoting):
    # Texts made up for the test: plain words, and in toxic texts five of the toxic words.
    pick = random.Random(7)
    made = lambda count: ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(count)]
    plain, toxic = made(300), made(words)
    rows = []
    for key in range(2400):
        said = pick.choices(plain, k=20)
        if key % 3 == 0:
            said += pick.sample(toxic, 5)
        elif key < 3 * quoting:
            said.append(toxic[key % words])
        rows.append((key, " ".join(pick.sample(said, len(said))), int(key % 3 == 0)))
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(documents.select("doc_id", "text"), documents.select("doc_id", "toxic"))
    rates = dict(score_toxicity(documents.withColumn("score", F.lit(0.0)), model).groupBy("toxic").agg(F.avg((F.col("score") >= 0.7).cast("int"))).collect())
    assert rates[1] > 0.97 and rates[0] < 0.03


def test_preferences_share_their_prompt(spark):
    # Turns made up for the test.
    turns = [
        (1, True, 0, "user", "Hi"), (1, True, 1, "assistant", "Hello"), (1, True, 2, "user", "Bye"), (1, True, 3, "assistant", "Bye!"),
        (1, False, 0, "user", "Hi"), (1, False, 1, "assistant", "Hello"), (1, False, 2, "user", "Bye"), (1, False, 3, "assistant", "No."),
        (1, False, 3, "assistant", "No."), (2, True, 0, "user", "same"), (2, False, 0, "user", "same"), (3, True, 0, None, None), (None, True, 0, "user", "x"),
        (4, True, 0, "user", None), (4, False, 0, "assistant", None),
    ]
    found = {r["pair_id"]: r for r in format_preferences(spark.createDataFrame(turns, "pair_id long, chosen boolean, turn long, role string, text string")).collect()}
    assert found.keys() == {1, 4} and found[1]["shared_turns"] == 3 and len(re.findall("user", found[1]["prompt"])) == 2
    for side, said in (("chosen", "Bye!"), ("rejected", "No.")):
        (learned,) = found[1][side]["learned"]
        assert found[1][side]["text"][learned["first"] : learned["last"]] == said + TURN_END
    assert found[4]["prompt"] == "" and found[4]["chosen"]["learned"] == []


def test_pipeline_keeps_clean_documents(spark, sf001):
    documents = read_table(spark, sf001, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, documents, sf001)
        assert kept.columns == documents.columns and 0.7 * documents.count() < kept.count() < documents.count(), name


def hits(documents, items, window=10):
    """Words, hit words and items of each text, with every window compared to every place."""
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    words = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in term.findall(text or "")]
    windows = {}
    for item in items:
        own = words(item["text"])
        for k in range(max(1, len(own) - window + 1) if own else 0):
            windows.setdefault(tuple(own[k : k + window]), set()).add(str(item["item_id"]))
    lengths, found = {len(w) for w in windows}, {}
    for row in documents:
        own, hit, items_hit = words(row["text"]), set(), set()
        for k in range(len(own)):
            for n in lengths:
                if tuple(own[k : k + n]) in windows and k + n <= len(own):
                    hit |= set(range(k, k + n))
                    items_hit |= windows[tuple(own[k : k + n])]
        found[row["doc_id"]] = (len(own), len(hit), len(items_hit), hashlib.sha256(",".join(sorted(items_hit)).encode()).hexdigest(), bool(hit))
    return found


@pytest.mark.parametrize("part", [decontaminate.AUTOMATON_BYTES, 3000])
def test_benchmark_matches_equal_brute_force(spark, sf0001, monkeypatch, part):
    monkeypatch.setattr(decontaminate, "AUTOMATON_BYTES", part)
    documents, items = (read_table(spark, sf0001, name).collect() for name in ("documents", "benchmark"))
    found = {r["doc_id"]: tuple(r)[1:] for r in decontaminate.run_benchmark_matches(spark, sf0001).collect()}
    assert found == hits(documents, items) and any(r[4] for r in found.values())


def test_filters_of_empty_tables(spark, no_documents):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert find_benchmark(no_documents, items).count() == 0
    nothing = learn_languages(no_documents.withColumn("lang", F.lit("fr")))
    text = spark.createDataFrame([(1, "bonjour"), (2, None)], "doc_id long, text string")
    assert {r["lang_pred"] for r in identify_languages(text, nothing).collect()} == {"und"}
    assert identify_languages(no_documents, nothing).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r["score"] < 0.7 for r in score_toxicity(text, learn_toxicity(no_documents, labels)).collect()} == {True}
    turns = spark.createDataFrame([], "pair_id long, chosen boolean, turn long, role string, text string")
    assert format_preferences(turns).count() == 0
