import pytest

#: Texts made up for the tests: odd white space, scripts, marks of special tokens, nulls and repeats.
ODD = ["", None, " ", "  a  ", "x   y\n\n z", "Hello<|endoftext|> there", "naïve ΑΣ İstanbul", "日本語 テキスト", "don't I'LL", "\x00 a\x01b", "a   b", "é ́a", "🙂🙂 x", "a b c", "a b c"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts with extra columns whose names clash with those of results."""
    rows = [(k if k != 3 else None, text, "fr", k) for k, text in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_tokens long")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)


@pytest.fixture(scope="session")
def alike_words():
    """Two long words made up so that sums of their letters times powers agree modulo any power of two."""
    word = "a"
    while len(word) < 1024:
        word += word.translate({97: "b", 98: "a"})
    return word, word.translate({97: "b", 98: "a"})
