"""Token counts, toxicity, preference formatting and embeddings against brute force or held-out rows."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cargolens.llm import embedding_dedup, token_counts, toxicity
from cargolens.llm.preference import format_preferences


def greedy(word, vocabulary):
    pieces = 0
    while word:
        size = next((n for n in range(len(word), 0, -1) if word[:n] in vocabulary), 0)
        if not size:
            return 1
        word, pieces = word[size:], pieces + 1
    return pieces


@settings(max_examples=300, deadline=None)
@given(st.sets(st.text("abc", min_size=1, max_size=5), min_size=1), st.text("abcd", max_size=20))
def test_piece_counter_equals_greedy_matching(vocabulary, word):
    assert token_counts.PieceCounter(sorted(vocabulary)).count(word) == greedy(word, vocabulary)


def test_count_tokens(spark):
    rows = spark.createDataFrame([(1, "Ab ab, 12"), (2, None), (3, ""), (4, "é"), (4, "é")], "doc_id long, text string")
    vocabulary = ["a", "b", "b</w>", "ab</w>", ",</w>", "1</w>", "2</w>", "Ã", "©</w>"]
    got = sorted(map(tuple, token_counts.count_tokens(rows, vocabulary).collect()))
    assert got == [(1, 5, 5), (2, 0, 0), (3, 0, 0), (4, 1, 2), (4, 1, 2)]


def test_toxicity_on_held_out_rows(spark):
    # Made-up words; the three rude stems are inflected differently in training and test rows.
    draw = random.Random(1)
    plain = ["".join(draw.choices("aeioulmnrst", k=draw.randint(3, 9))) for _ in range(2000)]

    def row(i, endings):
        toxic, words = i % 5 == 0, draw.choices(plain, k=draw.choice([10, 80, 400]))
        if toxic:
            for _ in range(draw.choice([1, 2, 6])):
                words.insert(draw.randrange(len(words)), draw.choice(["zzgru", "vrekk", "bxopp"]) + draw.choice(endings))
        return i, " ".join(words).capitalize() + ".", int(toxic)

    train = spark.createDataFrame([row(i, ["", "en", "ed"]) for i in range(600)], "doc_id long, text string, toxic int")
    test = spark.createDataFrame([row(i, ["", "ish", "o"]) for i in range(300)] + [(900, None, 0), (901, "", 0)],
                                 "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(train, train.select("doc_id", "toxic").unionAll(train.select(F.lit(None), F.lit(1))))
    got = toxicity.score_toxicity(test, model).select("doc.toxic", F.col("toxic").alias("found"), "severity").collect()
    assert sum(r.found and not r.toxic for r in got) <= 1
    assert sum(bool(r.found) == bool(r.toxic) for r in got) >= 0.98 * len(got)
    assert model.thresholds == sorted(model.thresholds)
    nothing = toxicity.train_toxicity(train, train.select("doc_id", "toxic").where("toxic = 0"))
    assert toxicity.score_toxicity(test, nothing).where("toxic").isEmpty()


def test_ordinal_fit_orders_grades():
    draw = np.random.default_rng(2)
    rows = [[0] * bool(a) + [1] * bool(b) for a, b in draw.integers(0, 2, (600, 2))]
    grades = np.array([len(r) for r in rows])
    weights, cuts = toxicity.fit_ordinal(rows, grades, 2)
    chances = toxicity.OrdinalModel({}, cuts.tolist()).grade_chances(np.array([weights[r].sum() for r in rows]))
    assert (chances.argmax(axis=1) == grades).all()


def test_preferences_share_the_prompt(spark):
    # Made-up conversations.
    schema = "conv_id long, turn long, role string, text string, side string"
    chosen = [(1, 0, "user", "hi", "x"), (1, 1, "assistant", "good", "x"), (1, 2, "user", "and?", "x"), (1, 3, "assistant", "", "x"),
              (2, 0, "user", "same", None), (2, 0, "user", "same", None), (3, 0, "user", None, None), (None, 0, "user", "lost", None)]
    rejected = [(1, 0, "user", "hi", "y"), (1, 1, "assistant", "bad", "y"), (2, 0, "user", "same", None), (4, 0, "assistant", "alone", None)]
    got = {r.conv_id: r for r in format_preferences(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    assert set(got) == {1, 2, 3, 4}
    one = got[1]
    assert (one.shared_turns, one.prompt) == (1, "<|user|>\nhi\n")
    assert one.chosen == "<|assistant|>\ngood\n<|user|>\nand?\n<|assistant|>\n\n"
    assert [one.chosen[s.start:s.start + s.length] for s in one.chosen_spans] == ["good\n", "\n"]
    assert [one.rejected[s.start:s.start + s.length] for s in one.rejected_spans] == ["bad\n"]
    assert (got[2].prompt, got[2].chosen, got[2].rejected) == ("<|user|>\nsame\n", "", "")
    assert (got[3].prompt, got[3].chosen, got[3].rejected) == ("", "<|user|>\n\n", "")
    assert (got[4].prompt, got[4].rejected) == ("", "<|assistant|>\nalone\n")


def test_embedding_links_match_brute_force(spark):
    draw = np.random.default_rng(5)
    base = draw.normal(size=(60, 20))
    near = [b + draw.normal(size=20) * 0.12 for b in base[:20] for _ in range(8)] + [base[0]] * 5 + [3 * base[1]]
    rows = [(i, [float(x) for x in v], int(i) % 2) for i, v in enumerate([*base, *near])]
    odd = [None, [], [0.0] * 20, [None] + [1.0] * 19, [float("nan")] * 20, [float("inf")] + [1.0] * 19, [1.0, 2.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    assert len(got) == len(rows)
    vectors = np.array([v for i, v, _ in rows if i < 1000], np.float32).astype(float)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.array([x for i, _, x in rows if i < 1000])
    links = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(links, False)
    found = np.array([got[i].n_links for i in range(len(unit))])
    assert (found <= links.sum(axis=1)).all() and found.sum() >= 0.95 * links.sum() > 0
    for i in range(len(unit)):
        assert got[i].component_id <= i and got[i].kept == (got[i].component_id == i)
    assert all(got[i].n_links == 0 and got[i].kept for i in got if i >= 1000)


def test_embeddings_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert embedding_dedup.near_duplicate_vectors(table).isEmpty()


def test_training_does_not_depend_on_the_file_layout(spark, test_data_dir):
    docs, labels = (spark.read.parquet(f"{test_data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    one, other = (toxicity.train_toxicity(docs.repartition(n), labels.repartition(n), max_rows=200) for n in (1, 7))
    assert one.weights == other.weights and one.thresholds == other.thresholds
