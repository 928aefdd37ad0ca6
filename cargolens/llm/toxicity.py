"""Severity of toxic language by cumulative-link ordinal regression on sparse text features.

Severity grades are ordered, so one set of weights serves all of them: a document's score is
the sum of the weights of the words and word beginnings it uses, and each step from one grade to the next is a
threshold on that score. The expected severity is the mean grade under the model.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.llm.tables import written

LETTERS = re.compile(r"[^\W\d_]+")
#: Word beginnings of these lengths catch inflected forms that training didn't see.
STEMS = (4, 5, 6)
CHUNKS_KEPT = 500_000
#: Least chi-square of a feature against the label; chance alone gives one in 100,000 features as much.
TELLING = 20


def word_features(chunk: str) -> list[str]:
    """Features of a piece of text without spaces: its words, and their beginnings marked by ``*``."""
    found = []
    for word in LETTERS.findall(chunk.lower()):
        found.append(word)
        found += [word[:n] + "*" for n in STEMS if len(word) > n]
    return found


def text_features(text: Column | str) -> Column:
    """Array column with the distinct features of each text."""

    @F.arrow_udf("array<string>")
    def features(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            chunks = set((value.as_py() or "").split())
            out.append(sorted({f for chunk in chunks for f in word_features(chunk)}))
        return pa.array(out, pa.list_(pa.string()))

    return features(text)


@dataclass
class OrdinalModel:
    """Weights by feature, and the thresholds between consecutive grades."""

    weights: dict[str, float]
    thresholds: list[float]

    def grade_chances(self, score: np.ndarray) -> np.ndarray:
        """Probability of each grade, one row per score."""
        upto = 1 / (1 + np.exp(-np.clip(np.array(self.thresholds)[None] - score[:, None], -30, 30)))
        return np.diff(upto, axis=1, prepend=0, append=1)


def fit_ordinal(rows: list[list[int]], grades: np.ndarray, features: int, penalty: float = 5e-5,
                steps: int = 600, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximise the penalised likelihood (full-batch Adam).

    ``rows`` has the numbers of the features present in each row. Grades run from 0 without gaps.
    """
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.array([c for r in rows for c in r], np.int64)
    levels = int(grades.max()) + 1
    held = np.cumsum(np.bincount(grades, minlength=levels))[:-1] / len(grades)
    both = np.concatenate([np.zeros(features), np.log(held / (1 - held))])
    mean, square = np.zeros_like(both), np.zeros_like(both)
    for step in range(1, steps + 1):
        weights, cuts = both[:features], np.concatenate([[-40.0], both[features:], [40.0]])
        score = np.bincount(row, weights[column], len(rows))
        high = 1 / (1 + np.exp(-np.clip(cuts[grades + 1] - score, -40, 40)))
        low = 1 / (1 + np.exp(-np.clip(cuts[grades] - score, -40, 40)))
        chance = np.maximum(high - low, 1e-9)
        slope = np.bincount(column, (1 - high - low)[row], features) / len(rows) + penalty * weights
        steps_up = np.bincount(grades + 1, -high * (1 - high) / chance, levels + 1)
        steps_up += np.bincount(grades, low * (1 - low) / chance, levels + 1)
        gradient = np.concatenate([slope, steps_up[1:-1] / len(rows)])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        both = both - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        both[features:] = np.maximum.accumulate(both[features:])
    return both[:features], both[features:]


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, max_features: int = 3_000) -> OrdinalModel:
    """Fit severity grades from ``labels`` (``doc_id``, ``toxic`` 0 or 1) on at most about ``max_rows`` documents.

    The labels only say whether a document is toxic. How severe a toxic one is follows from how many of the
    telling features it uses: up to the median is grade 1, more is grade 2. Of each class, up to half of
    ``max_rows`` labelled documents are drawn by a hash of their id; the fit then takes a few MB on the
    driver, whatever the size of the corpus. Of the features that tell the classes apart, the ``max_features`` with the
    highest chi-square values are used. Labels that are null, or whose document is missing, are ignored.
    Without both classes, the model finds nothing toxic.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    held = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(held) < 2:
        return OrdinalModel({}, [30.0, 31.0])
    draw = F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    share = F.when(F.col("toxic") == 1, max_rows / 2 / held[1]).otherwise(max_rows / 2 / held[0])
    sample = F.broadcast(labels.where(draw < share))  # about max_rows, whatever the size of the corpus
    rows = written(docs.select("doc_id", "text").join(sample, "doc_id").select(
        "doc_id", "toxic", text_features("text").alias("features")), "toxicity")

    counts = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return OrdinalModel({}, [30.0, 31.0])
    used = rows.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_clean"))
    a, b = F.col("in_toxic") / counts[1], F.col("in_clean") / counts[0]
    held = (F.col("in_toxic") + F.col("in_clean")) / (counts[1] + counts[0])
    chi_square = (a - b) ** 2 / (held * (1 - held) * (1 / counts[1] + 1 / counts[0]))
    telling = (used.where(held < 1).select("feature", (a > b).alias("bad"), chi_square.alias("tells")).where(F.col("tells") >= TELLING)
               .orderBy(F.desc("tells"), "feature").limit(max_features).collect())
    number = {r["feature"]: i for i, r in enumerate(telling)}
    names = docs.sparkSession.createDataFrame([(f, i) for f, i in number.items()], "feature string, number int")
    present = (rows.select("doc_id", "toxic", F.explode_outer("features").alias("feature"))
               .join(F.broadcast(names), "feature", "left").groupBy("doc_id", "toxic")
               .agg(F.sort_array(F.collect_list("number")).alias("numbers")).orderBy("doc_id").collect())
    toxic = np.array([r["toxic"] for r in present])
    telltale = np.array([sum(telling[i]["bad"] for i in r["numbers"]) for r in present])
    grades = toxic + (toxic == 1) * (telltale > np.median(telltale[toxic == 1]))
    weights, cuts = fit_ordinal([r["numbers"] for r in present], grades.astype(np.int64), len(number))
    return OrdinalModel({f: float(weights[i]) for f, i in number.items()}, cuts.tolist())


def grade_chances(text: Column, model: OrdinalModel) -> Column:
    """Array column with the probability of each severity grade; texts without known features get the prior."""
    numbers = {f: i for i, f in enumerate(model.weights)}
    weights = np.array([*model.weights.values(), 0.0])
    chunks: dict[str, tuple[int, ...]] = {}  # of this worker

    @F.arrow_udf("array<double>")
    def chances(texts: pa.Array) -> pa.Array:
        score = np.zeros(len(texts))
        for i, text in enumerate(texts):
            active: set[int] = set()
            for chunk in set((text.as_py() or "").split()):
                known = chunks.get(chunk)
                if known is None:
                    if len(chunks) >= CHUNKS_KEPT:
                        chunks.clear()
                    known = chunks[chunk] = tuple(numbers[f] for f in word_features(chunk) if f in numbers)
                active.update(known)
            score[i] = weights[list(active)].sum() if active else 0
        return pa.array(list(model.grade_chances(score)), pa.list_(pa.float64()))

    return chances(text)


def score_toxicity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """All columns of ``docs`` in the struct ``doc``, with ``severity`` (expected grade, 0 to 2) and ``toxic``.

    A document is toxic if some toxic grade is likelier than none. Null and empty texts are clean.
    """
    return (docs.select(F.struct("*").alias("doc"), grade_chances(F.col("text"), model).alias("chances"))
            .select("doc", (F.col("chances")[1] + 2 * F.col("chances")[2]).alias("severity"),
                    ((F.col("chances")[0] < 0.5) & (F.length("doc.text") > 0)).alias("toxic"))
            .withColumn("toxic", F.coalesce("toxic", F.lit(False))))
