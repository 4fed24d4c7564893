"""Document quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger holds the measurements and one
``failed_rules`` number whose bit *i* says that rule *i* failed.  A policy is a versioned
set of rules; applying one, or asking what each of its rules alone removes, is bitwise
arithmetic over the ledger and never reads a text again.

Null and empty texts have no words and fail ``few_words``.  Repeated rows are judged one by
one; further columns of the input stay out of the ledger.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.llm import textbatch as tb

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_letter_words"]

# Rule i owns bit i for good: new rules go to the end, so stored ledgers stay readable.
RULES: list[tuple[str, str]] = [
    ("few_words", "n_words < 10"),
    ("repeated_phrases", "100 * n_repeat_words > 20 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("duplicate_lines", "10 * n_dup_lines > 3 * n_lines"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 12 * n_words"),
    ("capitals", "10 * n_capitals > 4 * word_chars"),
    ("words_without_letters", "10 * n_letter_words < 7 * n_words"),
]

BASE_RULES = ["few_words", "repeated_phrases"]

# Rules of each policy version.
POLICIES: dict[int, list[str]] = {
    1: BASE_RULES,
    2: [name for name, _ in RULES],
}

_SYMBOLS = tb.byte_table(b"#*$%&|<>")
_CAPITALS = tb.byte_table(bytes(range(65, 91)))


def rule_mask(names: list[str]) -> int:
    """The number with the bits of the named rules set."""
    known = {name: i for i, (name, _) in enumerate(RULES)}
    return sum(1 << known[name] for name in set(names))


def _line_counts(texts: pa.Array) -> tuple[list[int], list[int]]:
    """Lines with a word, and how many of them equal an earlier one."""
    total, repeated = [], []
    for text in texts.cast(pa.binary()).to_pylist():
        lines = [line for line in (text or b"").split(b"\n") if line.strip()]
        total.append(len(lines))
        repeated.append(len(lines) - len(set(lines)))
    return total, repeated


def _measure_slice(texts: pa.Array) -> pa.StructArray:
    counts, words, distinct = tb.words_of(texts)
    owner = np.repeat(np.arange(len(counts)), counts)
    chars = pc.utf8_length(distinct).to_numpy(zero_copy_only=False)
    lettered = pc.match_substring_regex(distinct, r"\p{L}").to_numpy(zero_copy_only=False)
    lines, repeated = _line_counts(texts)
    columns = [
        counts,
        np.bincount(owner, weights=chars[words], minlength=len(counts)),
        tb.byte_counts(texts, _SYMBOLS),
        repeated,
        tb.repeated_window_words(counts, words),
        lines,
        tb.byte_counts(texts, _CAPITALS),
        np.bincount(owner, weights=lettered[words], minlength=len(counts)),
    ]
    return pa.StructArray.from_arrays([pa.array(np.asarray(c).astype(np.int64)) for c in columns], names=MEASURES)


MEASURES_TYPE = "struct<" + ",".join(f"{m}:bigint" for m in MEASURES) + ">"


def _judged(docs: DataFrame) -> DataFrame:
    """The input rows as one column ``document`` beside their measurements and failure bits."""
    measured = docs.select(F.struct("*").alias("document"), tb.over_texts(F.col("text"), _measure_slice, MEASURES_TYPE).alias("m"))
    failed = F.lit(0).cast("long")
    for i, (_, rule) in enumerate(RULES):
        failed = failed.bitwiseOR(F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return measured.select("document", "m.*").withColumn("failed_rules", failed)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the measurements and ``failed_rules``."""
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return _judged(narrow).select("document.doc_id", *MEASURES, "failed_rules")


def passes(policy: int, failed: Column | None = None) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    failed = F.col("failed_rules") if failed is None else failed
    return failed.bitwiseAND(F.lit(rule_mask(POLICIES[policy])).cast("long")) == 0


def ablation(ledger: DataFrame, policy: int) -> DataFrame:
    """What each rule of a policy does, from one aggregation over the ledger.

    ``failed`` counts documents that break the rule, ``only_this`` those that no other rule
    of the policy removes, which is what leaving the rule out would bring back.
    """
    mask = rule_mask(POLICIES[policy])
    in_policy = F.col("failed_rules").bitwiseAND(F.lit(mask).cast("long"))
    names = [(i, name) for i, (name, _) in enumerate(RULES) if mask >> i & 1]
    totals = ledger.agg(F.array(*[
        F.struct(
            F.lit(name).alias("rule"),
            F.count_if(F.col("failed_rules").bitwiseAND(F.lit(1 << i).cast("long")) != 0).alias("failed"),
            F.count_if(in_policy == 1 << i).alias("only_this"),
        )
        for i, name in names
    ]).alias("rules"))
    return totals.select(F.inline("rules"))


def kept_documents(docs: DataFrame, policy: int = 2) -> DataFrame:
    """The documents that pass the policy, with all their columns."""
    return _judged(docs).where(passes(policy)).select("document.*")


def document_quality_ledger(spark: SparkSession, source: str) -> DataFrame:
    """Ledger and verdict of every document of the folder, under the newest policy.

    ``base_failed`` marks documents that are too short or too repetitive; ``kept`` those that
    pass every rule of the policy.
    """
    ledger = rule_ledger(spark.read.parquet(f"{source}/documents.parquet"))
    return ledger.select(
        "*",
        (~passes(1)).alias("base_failed"),
        passes(max(POLICIES)).alias("kept"),
        F.lit(max(POLICIES)).alias("policy"),
    )
