"""Phrases, word use of sources and language identification, against plain versions and on odd rows."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from plain_phrases import best_phrases
from plain_sources import source_audit

from cargolens.llm import batches, collocations, language_id, source_divergence


@pytest.fixture(scope="module")
def talk(spark):
    """Made-up sentences of common and rare words in three languages, with nulls, ties, repeated rows and a long text."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["É", "é", "x\xa0y", "<b>", "x|y", "\x00"]
    rows = []
    for i in range(400):
        text = [draw.choice(words[:draw.choice([5, 20, 46])]) for _ in range(draw.randint(0, 30))]
        text += draw.choice([["New", "york", "City"], ["new", "York"], ["a|b", "cd"], [], ["ties", "one."], ["ties", "two."]])
        rows.append((draw.choice([" ", "\t ", " "]).join(text) + draw.choice([".", "!\n", "\x0b", "", ";a b"]),
                     draw.choice(["en", "en", "en", "d|e", None, ""]), draw.choice(["s", "s", "s", "t", "ü", None]), "clash"))
    rows += [rows[0]] * 12 + [(None, "en", "s", None), ("", None, None, None), ("lonely", "fr", "s", None), ("a b " * 20_000, "en", "s", None),
                              (None, "no words", "s", None), (None, "no words", "t", None)]
    return spark.createDataFrame(rows, "text string, lang string, source string, n string").repartition(3)


@pytest.mark.parametrize(("limit", "per_round"), [(2000, 200_000), (7, 10)])
def test_phrases_equal_a_plain_count(talk, limit, per_round):
    found = collocations.mine_phrases(talk, min_count=5, limit=limit, pairs_per_round=per_round)
    rows = [tuple(row) for row in talk.select("text", "lang").collect()]
    assert sorted(map(tuple, found.collect())) == best_phrases(rows, 5, limit)


def test_phrase_counts_beyond_64_bits(spark):
    one = spark.createDataFrame([(10**12, 2 * 10**12, 3 * 10**12)], "a long, l long, r long")
    assert one.select(collocations._floor_score("a", "l", "r")).first()[0] == 10**6 // 6


def test_source_audit_equals_a_plain_one(talk):
    found = source_divergence.audit_sources(talk, top=9)
    rows = [tuple(row) for row in talk.select("text", "lang", "source").collect()]
    assert sorted(map(tuple, found.collect())) == source_audit(rows, 3, 9)


def test_no_documents(spark, no_docs):
    assert collocations.mine_phrases(no_docs).count() == 0
    assert source_divergence.audit_sources(no_docs).count() == 0
    assert language_id.identify_languages(no_docs, language_id.train_languages(no_docs)).count() == 0


def test_pieces_of_a_batch_keep_all_rows():
    batch = pa.RecordBatch.from_pydict({"text": ["a" * 9, None, "b", "c" * 30, "", "d"]})
    pieces = list(batches.bounded([batch], limit=10))
    assert [len(p) for p in pieces] == [3, 1, 2]
    assert sum((p["text"].to_pylist() for p in pieces), []) == batch["text"].to_pylist()


def phrases_of(text, labelled):
    """Greedy cut of ``text`` into longest phrases found in ``labelled``."""
    count = 0
    while text:
        size = 1
        while size < len(text) and text[:size + 1] in labelled:
            size += 1
        count, text = count + 1, text[size:]
    return count


def test_phrase_counts_equal_a_plain_search():
    draw = random.Random(2)
    labelled = {lang: "".join(draw.choices(letters, k=600)) for lang, letters in (("x", "abc "), ("y", "bcdé"))}
    moves = []
    for lang, text in labelled.items():
        symbols = language_id.symbols_of(pa.array([text]))[0].tobytes()
        moves += [(lang, s, c, t) for s, out in enumerate(language_id.suffix_automaton(symbols)) for c, t in out.items()]
    model = language_id._joined(pa.table(dict(zip(["lang", "state", "symbol", "to"], zip(*moves)))))
    texts = ["".join(draw.choices("abcdéq ", k=n)).strip() for n in (0, 1, 5, 80, 900)] + ["A  b--c"]
    found = language_id.phrase_counts(pa.array(texts), model)
    plain = [" ".join(t.lower().replace("-", " ").split()) for t in texts]
    spaced = {lang: " ".join(text.split(" ")) for lang, text in labelled.items()}
    for row, lang in zip(found, model.languages):
        known = language_id.symbols_of(pa.array([spaced[lang]]))[0].tobytes().decode("latin-1")
        codes = [language_id.symbols_of(pa.array([t]))[0].tobytes().decode("latin-1") for t in plain]
        assert row.tolist() == [phrases_of(t, known) for t in codes]


def test_languages_of_odd_texts(spark):
    """Made-up languages with letters of their own; a long text is judged as a whole."""
    draw = random.Random(1)
    write = lambda letters, n: " ".join("".join(draw.choices(letters, k=draw.randint(2, 6))) for _ in range(n))
    rows = [(write(letters, 60), lang, "clash") for lang, letters in (("aa", "abcde"), ("bb", "cdefg"), ("ж", "жшщ")) for _ in range(30)]
    rows += [rows[0]] * 50 + [(None, "aa", None), ("12 ?!", "bb", None), ("abc", None, None)]
    model = language_id.train_languages(spark.createDataFrame(rows, "text string, lang string, score string"))
    texts = [(write("cdefg", 8_000) + write("abcde", 3_000), "bb"), (write("abcde", 30).upper(), "aa"), ("ЖШЩ", "ж"), ("12 — ?", "und"),
             ("", "und"), (None, "und")]
    docs = spark.createDataFrame(texts, "text string, lang_pred string")
    found = language_id.identify_languages(docs, model).collect()
    assert [r.lang_pred for r in found] == [lang for _, lang in texts]
    assert all(0 <= r.score <= 1 for r in found)


def test_held_out_documents_are_named_right(spark, test_data_dir):
    from cargolens.llm.corpus_jobs import document_languages

    docs = spark.read.parquet(f"{test_data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, f"{test_data_dir}/sf0.01").where("held_out").join(docs, "doc_id").collect()
    assert len(rows) > 150
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
