"""Language identification by rank-order profiles of character n-grams.

Texts are lower-cased, everything but letters becomes a single blank, and runs of one to
three characters are counted.  A language's profile lists its most frequent n-grams in
order.  A document's own most frequent n-grams are compared with every profile: each adds
how far out of place it is, or the profile's length when the profile lacks it.  The
language with the smallest sum wins, ties to the first name.

A text that is null or has no letter is ``und`` with score 0, as is every text when there
is nothing to learn from.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadtime.llm import textbatch as tb

PROFILE_SIZE = 400
UNKNOWN = "und"


@functools.cache
def _letter_table() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _grams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """The codes of all n-grams of each text (empty for texts without letters)."""
    lowered = [(t or "").lower() for t in texts.to_pylist()]
    codes = np.frombuffer((" " + " ".join(lowered) + " ").encode("utf-32-le", "replace"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in lowered])
    letter = _letter_table()[codes]
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    kept[0] = True
    at = np.concatenate([[0], np.cumsum(kept)])
    chars = np.where(letter, codes, np.uint32(32))[kept].astype(np.uint64)
    single = chars == 32
    pairs = chars[:-1] | chars[1:] << np.uint64(21)
    triples = pairs[:-1] | chars[2:] << np.uint64(42)
    out = []
    for start, end in zip(np.concatenate([[0], ends[:-1]]), ends, strict=True):
        # The blank before the first letter belongs to the text, as does the one after the last.
        a, b = max(at[start + 1] - 1, 0), at[end + 1]
        if not letter[start + 1 : end].any():
            out.append(np.empty(0, np.uint64))
            continue
        out.append(np.concatenate([chars[a:b][~single[a:b]], pairs[a : b - 1], triples[a : b - 2]]))
    return out


def _count_grams(batches):
    for batch in batches:
        languages = batch.column("lang")
        texts = batch.column("text")
        for a, b in tb.slice_bounds(tb.text_sizes(texts)):
            grams = _grams(texts.slice(a, b - a))
            names = np.array(languages.slice(a, b - a).to_pylist(), object)
            for name in sorted(set(names)):
                found, times = np.unique(np.concatenate([g for g, n in zip(grams, names, strict=True) if n == name]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(times.astype(np.int64))],
                    names=["lang", "gram", "times"],
                )


def language_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """``lang``, ``gram`` and ``place`` (from 0): each language's most frequent n-grams over all its texts.

    Rows with a null ``lang`` or ``text`` teach nothing.
    """
    known = docs.where("lang is not null and text is not null").select(F.col("lang").cast("string"), F.col("text").cast("string"))
    totals = known.mapInArrow(_count_grams, "lang string, gram long, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    # Filtering on the plain row number lets Spark drop the rest before the shuffle.
    number = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "gram"))
    return totals.withColumn("number", number).where(F.col("number") <= size).select("lang", "gram", (F.col("number") - 1).alias("place"))


def language_predictor(profiles: DataFrame, size: int = PROFILE_SIZE):
    """A function of a text column giving ``struct<lang, score>``.

    The profiles (at most ``size`` rows per language) travel with the function.  The score is
    1 less the distance as a share of the largest possible one.
    """
    rows = profiles.collect()
    languages = sorted({r.lang for r in rows})
    known = np.unique(np.array([r.gram for r in rows], np.int64).astype(np.uint64))
    places = np.full((len(known) + 1, max(len(languages), 1)), -1, np.int32)
    for r in rows:
        places[np.searchsorted(known, np.uint64(r.gram)), languages.index(r.lang)] = r.place

    def predict(texts: pa.Array) -> pa.StructArray:
        named, scores = [], []
        for grams in _grams(texts):
            if not len(grams) or not languages:
                named.append(UNKNOWN)
                scores.append(0.0)
                continue
            found, times = np.unique(grams, return_counts=True)
            own = found[np.argsort(-times, kind="stable")[:size]]
            at = np.searchsorted(known, own)
            at[at == len(known)] = 0
            at[known[at] != own] = len(known)
            there = places[at]
            distance = np.where(there < 0, size, np.abs(there - np.arange(len(own))[:, None])).sum(axis=0)
            best = int(np.argmin(distance))
            named.append(languages[best])
            scores.append(1 - float(distance[best]) / (size * len(own)))
        return pa.StructArray.from_arrays([pa.array(named, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    return lambda text: tb.over_texts(text, predict, "struct<lang:string,score:double>")


def held_out_quarter(doc_id: Column) -> Column:
    """True for a fixed quarter of the ids, which no profile learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """The predicted language of every document, learnt from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    predict = language_predictor(language_profiles(docs.where(~held_out_quarter(F.col("doc_id")))))
    return docs.select("doc_id", held_out_quarter(F.col("doc_id")).alias("held_out"), predict(F.col("text")).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")
    )
