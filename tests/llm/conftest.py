"""Made-up documents for the corpus tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, size double, doc string"


@pytest.fixture(scope="session")
def docs(spark):
    """A few hundred made-up rows: copies, near copies, shared lines, nulls, empty and long texts, clashing column names."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(2, 8))) for _ in range(900)]
    texts = [" ".join(draw.choices(words, k=draw.choice([3, 20, 60, 200]))) for _ in range(150)]
    texts += [t.upper() for t in texts[:20]] + [t + " more" for t in texts[20:50]] + [texts[60]] * 40
    texts += [t + "\n \t SHARED line \n\nend" for t in texts[70:90]] + [t + "\n\nshared LINE" for t in texts[90:95]]
    texts += [None, "", " ", "\n", " ", "x", "É a\x0bB", " two  spaces\n  and\ttabs ", "w " * 30_000, "<|endoftext|> it's 12"]
    rows = [(i, t, "en", draw.choice(["a", "a", "a", "b", "ü", None]), None, "clash", 1.0, None) for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, "no id", None, None, None, None, None, None)]
    draw.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
