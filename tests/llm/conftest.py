import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns that carry names which the operators use inside.
CLASHING = {"size": "7", "score": "'x'", "id": "-1L", "key": "0", "spans": "'y'", "lang_pred": "'z'", "set_id": "5", "count": "1", "label": "3"}


def invented_words(seed: int, n: int) -> str:
    """Words made up for a test."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgiklmnoprstuv") for _ in range(draw.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, with extra columns of clashing names."""

    def make(texts, **more):
        rows = [(i, t, more.get("langs", [None] * len(texts))[i], more.get("sources", ["s"] * len(texts))[i], None) for i, t in enumerate(texts)]
        docs = spark.createDataFrame(rows, SCHEMA)
        return docs.selectExpr("*", *(f"{value} AS {name}" for name, value in CLASHING.items()))

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, tiny, repeated, odd and very long texts, made up for tests."""
    long = invented_words(1, 30_000)
    same = invented_words(2, 80)
    return [None, "", " \t\n", "a", "Ünï çödé ... 東京 \U0001f600", same, same, same.upper(), long, long + " end", "aaaa" * 500, "x\x00y", invented_words(3, 60), "<|endoftext|> 12 %%"]
