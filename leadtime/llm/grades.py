"""Ordinal regression of document grades on hashed text features.

A document's score is a sum of learnt weights over its hashed words and word shapes.  All
grades share these weights; ordered thresholds cut the score into grades, so
P(grade > j) = sigmoid(score - threshold j).  This gives an expected grade and the
probability of the tail from any grade up, by which documents are selected.

Words count once per document, without case and punctuation.  Shapes (``Aa``, ``a!``, ``|``)
count by their share of the words, so a passage of markup or capitals shows at any length.
A null or empty text has no features and gets the grades' base rate.  Without any rated
document nothing can be learnt: the grades are null and every document is selected.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.llm import textbatch as tb

# Words take the feature numbers below WORDS, word shapes the rest.
WORDS = 1 << 18
DIMENSIONS = WORDS + (1 << 12)
MAX_RATED = 20_000
TOP_GRADE = 2
FEATURES_TYPE = "struct<at:array<int>,value:array<float>>"


def _hashed(words: pa.Array, first: int, end: int) -> np.ndarray:
    """Feature numbers from ``first`` to below ``end`` for distinct words; the blank word has none (-1)."""
    return np.fromiter(
        (first + xxhash.xxh64_intdigest(w) % (end - first) if w else -1 for w in words.cast(pa.binary()).to_pylist()), np.int64, len(words)
    )


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Offsets per text, feature numbers and values."""
    counts, words, distinct = tb.words_of(texts)
    owner = np.repeat(np.arange(len(counts)), counts)
    shape = distinct
    for pattern, mark in ((r"\p{Lu}\p{Lu}+", "B"), (r"\p{Lu}", "A"), (r"\p{Ll}+", "a"), (r"\p{N}+", "0")):
        shape = pc.replace_substring_regex(shape, pattern, mark)
    plain = _hashed(pc.utf8_lower(pc.replace_substring_regex(distinct, r"[^\p{L}\p{N}]+", "")), 0, WORDS)[words]
    shaped = _hashed(shape, WORDS, DIMENSIONS)[words]
    there = plain >= 0
    seen = np.unique(owner[there] * DIMENSIONS + plain[there])
    shapes, times = np.unique(owner * DIMENSIONS + shaped, return_counts=True)
    cells = np.concatenate([seen, shapes])
    values = np.concatenate([np.ones(len(seen)), 4 * times / np.maximum(counts, 1)[shapes // DIMENSIONS]])
    order = np.argsort(cells, kind="stable")
    cells, values = cells[order], values[order]
    return np.searchsorted(cells, np.arange(len(counts) + 1) * DIMENSIONS), cells % DIMENSIONS, values


def _feature_column(texts: pa.Array) -> pa.StructArray:
    offsets, at, values = _features(texts)
    offsets = pa.array(offsets.astype(np.int32))
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(offsets, pa.array(at.astype(np.int32))), pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.float32)))],
        names=["at", "value"],
    )


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_thresholds(offsets, at, values, grades, top: int = TOP_GRADE, steps: int = 300, ridge: float = 1e-5, evidence: float = 5.0):
    """Weights and ordered thresholds that minimise the penalised loss of the observed grades, by Adam.

    A feature gets a weight only if the mean grade of the documents that have it lies
    ``evidence`` standard errors off the overall mean.  Thousands of chance weights would
    otherwise add up in long texts and hide the few words that matter.  For the same reason a word can only lower the score, while shapes, being
    shares of the words, can move it either way.
    """
    n = len(grades)
    row = np.repeat(np.arange(n), np.diff(offsets))
    times = np.bincount(at, minlength=DIMENSIONS)
    shift = np.bincount(at, weights=(grades - grades.mean())[row], minlength=DIMENSIONS)
    usual = np.abs(shift) >= evidence * np.sqrt(times) * max(grades.std(), 1e-9)
    usual &= times > 0
    row, at, values = row[usual[at]], at[usual[at]], values[usual[at]]
    share = (np.array([(grades > j).sum() for j in range(top)]) + 0.5) / (n + 1)
    theta = -np.log(share / (1 - share))
    theta = np.maximum.accumulate(theta + np.arange(top) * 1e-3)
    # The first threshold is free, the gaps between thresholds stay positive through exp().
    params = np.concatenate([np.zeros(DIMENSIONS), theta[:1], np.log(np.diff(theta))])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        gaps = np.exp(params[DIMENSIONS + 1 :])
        theta = params[DIMENSIONS] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(row, weights=params[at] * values, minlength=n)
        edges = np.concatenate([[-np.inf], theta, [np.inf]])
        upper, lower = _sigmoid(edges[grades + 1] - score), _sigmoid(edges[grades] - score)
        upper, lower = np.where(grades == top, 1.0, upper), np.where(grades == 0, 0.0, lower)
        chance = np.maximum(upper - lower, 1e-9)
        up, down = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        slope = np.zeros_like(params)
        slope[:DIMENSIONS] = np.bincount(at, weights=(up - down)[row] * values, minlength=DIMENSIONS) / n + ridge * params[:DIMENSIONS]
        by_edge = (np.bincount(grades + 1, weights=-up, minlength=top + 2) + np.bincount(grades, weights=down, minlength=top + 2))[1 : top + 1] / n
        slope[DIMENSIONS] = by_edge.sum()
        slope[DIMENSIONS + 1 :] = np.cumsum(by_edge[::-1])[::-1][1:] * gaps
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        params -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        np.minimum(params[:WORDS], 0, out=params[:WORDS])
    theta = params[DIMENSIONS] + np.concatenate([[0], np.cumsum(np.exp(params[DIMENSIONS + 1 :]))])
    return params[:DIMENSIONS].astype(np.float32), theta


def grade_model(docs: DataFrame, ratings: DataFrame, max_rated: int = MAX_RATED, top: int = TOP_GRADE):
    """Learn from at most ``max_rated`` rated documents (``doc_id``, ``grade`` from 0 to ``top``).

    The ratings with the smallest hashed ids are taken, so the choice is the same at every
    run.  Their number bounds what is broadcast and what the one fitting task holds.
    Returns the weights and thresholds, or None without a rated document.
    """
    rated = ratings.where(F.col("grade").between(0, top) & F.col("doc_id").isNotNull()).select("doc_id", F.col("grade").cast("int").alias("grade"))
    chosen = F.broadcast(rated.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(max_rated))
    texts = docs.select("doc_id", "text").join(chosen, "doc_id")
    featured = texts.select("grade", tb.over_texts(F.col("text"), _feature_column, FEATURES_TYPE).alias("f")).select("grade", "f.at", "f.value")

    def fit(batches):
        table = pa.Table.from_batches(list(batches), pa.schema([("grade", pa.int32()), ("at", pa.list_(pa.int32())), ("value", pa.list_(pa.float32()))]))
        if table.num_rows:
            offsets = tb.starts_of(pc.list_value_length(table["at"]).to_numpy())
            at = pc.list_flatten(table["at"]).to_numpy()
            weights, theta = fit_thresholds(offsets, at, pc.list_flatten(table["value"]).to_numpy(), table["grade"].to_numpy(), top)
            yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()], "thresholds": [theta.tolist()]})

    found = featured.repartition(1).mapInArrow(fit, "weights binary, thresholds array<double>").collect()
    return (np.frombuffer(found[0].weights, np.float32), np.array(found[0].thresholds)) if found else None


def graded(docs: DataFrame, model) -> DataFrame:
    """The input rows as one column ``document`` beside ``score``, ``expected_grade`` and ``tail``.

    ``tail[j]`` is the probability of a grade above *j*.
    """
    if model is None:
        return docs.select(F.struct("*").alias("document"), *(F.lit(None).cast(t).alias(c) for c, t in (("score", "double"), ("expected_grade", "double"), ("tail", "array<double>"))))
    shared = docs.sparkSession.sparkContext.broadcast(model[0])
    thresholds = [float(t) for t in model[1]]

    def score(texts: pa.Array) -> pa.Array:
        offsets, at, values = _features(texts)
        row = np.repeat(np.arange(len(texts)), np.diff(offsets))
        return pa.array(np.bincount(row, weights=shared.value[at] * values, minlength=len(texts)), pa.float64())

    tail = F.array(*[1 / (1 + F.exp(F.lit(t) - F.col("score"))) for t in thresholds])
    total = tail[0]
    for j in range(1, len(thresholds)):
        total = total + tail[j]
    return docs.select(F.struct("*").alias("document"), tb.over_texts(F.col("text"), score, "double").alias("score")).select(
        "document", "score", total.alias("expected_grade"), tail.alias("tail")
    )


def selected(graded_docs: DataFrame, least: int = TOP_GRADE, chance: float = 0.5):
    """Whether a graded row reaches grade ``least`` with at least the given probability."""
    return F.coalesce(graded_docs["tail"][least - 1] >= chance, F.lit(True))


def label_grades(labels: DataFrame) -> DataFrame:
    """Grades from two judgements: one point for good quality and one for not being toxic."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def document_grades(spark: SparkSession, source: str) -> DataFrame:
    """Expected grade, tail probabilities and selection of every document of the folder."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    model = grade_model(docs, label_grades(spark.read.parquet(f"{source}/labels.parquet")))
    found = graded(docs.select("doc_id", "text"), model)
    return found.select(
        "document.doc_id", "score", "expected_grade", F.col("tail")[0].alias("p_above_0"), F.col("tail")[1].alias("p_above_1"), selected(found).alias("kept")
    )


def selected_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the fitted model selects, with all their columns."""
    found = graded(docs, grade_model(docs, label_grades(labels)))
    return found.where(selected(found)).select("document.*")
