"""Compact document fingerprints by one-permutation MinHash.

A document is its set of five-word shingles; a shorter one is a single shingle.  Each shingle
is hashed once.  The hash's upper bits choose one of 256 bins, and a bin keeps its least hash.
An empty bin takes the value of another bin (optimal densification): it asks bins in a random
order of its own, the same for every document, and takes the first that is filled.  Of every
bin the lowest 8 bits are stored, eight bins to a number.  Two fingerprints agree in a bin with
the documents' Jaccard similarity, or by chance; the estimate corrects for chance.

Only built-in column functions are used.  Null texts and texts without words have an empty
fingerprint, which is like another empty one (1) and unlike all others (0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.llm import numbering
from leadtime.llm.scratch import Scratch

WIDTH = 5
BINS, BITS = 256, 8
TRIES = 16
# The bits below those that choose the bin; all of them set marks an empty bin.
_REST = 2**56 - 1
_LANES = 64 // BITS


def _bin(hashed: Column) -> Column:
    return F.shiftright(hashed, 56)


def _filled(value: Column) -> Column:
    return value.bitwiseAND(F.lit(_REST)) != F.lit(_REST)


def _donor(place: Column, bins: Column, filled: Column) -> Column:
    """The value that an empty bin takes: from the first filled bin in this bin's own random order."""
    asked = []
    for number in range(TRIES):
        value = F.get(bins, F.pmod(F.xxhash64(place, F.lit(number)), F.lit(BINS)).cast("int"))
        asked.append(F.when(_filled(value), value))
    # After these tries the filled bins follow in a random order too: the least hash is the next.
    low = F.lit(2**BITS - 1)
    rest = F.transform(filled, lambda value: F.xxhash64(place, _bin(value)).bitwiseAND(F.lit(-(2**BITS))).bitwiseOR(value.bitwiseAND(low)))
    return F.coalesce(*asked, F.array_min(rest))


def _packed(dense: Column) -> Column:
    """The stored bits of all bins, eight bins to a number."""
    empty = F.lit(0).cast("long")
    return F.transform(
        F.sequence(F.lit(0), F.lit(BINS // _LANES - 1)),
        lambda i: F.aggregate(F.slice(dense, i * _LANES + 1, F.lit(_LANES)), empty, lambda x, y: F.shiftleft(x, BITS).bitwiseOR(y)),
    )


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the packed fingerprint of the column ``text`` as ``name``, an array of longs."""
    words, ordered, bins, filled = (F.col(f"{name}_{part}") for part in ("words", "ordered", "bins", "filled"))
    # Places past the end are null and do not count in a hash.
    shingles = F.transform(F.slice(words, 1, F.greatest(F.size(words) - (WIDTH - 1), F.lit(1))), lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, WIDTH))))
    marks = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)), lambda i: F.shiftleft(i.cast("long"), 56).bitwiseOR(F.lit(_REST)))
    dense = F.transform(bins, lambda value, i: F.when(_filled(value), value).otherwise(_donor(i, bins, filled)).bitwiseAND(F.lit(2**BITS - 1)))
    steps = {
        "words": F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^ \t-\r]+"), F.lit(0)),
        "ordered": F.sort_array(F.concat(shingles, marks)),
        "bins": F.filter(ordered, lambda value, i: (i == 0) | (_bin(value) != _bin(F.get(ordered, i - 1)))),
        "filled": F.filter(bins, _filled),
    }
    out = df
    for part, column in steps.items():
        out = out.withColumn(f"{name}_{part}", column)
    # As the only element of an array, the filled-up bins are computed once and not for every number.
    packed = F.get(F.transform(F.array(dense), _packed), F.lit(0))
    out = out.withColumn(name, F.when(F.size(words) > 0, packed).otherwise(F.array().cast("array<long>")))
    return out.drop(*(f"{name}_{part}" for part in steps))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two documents from their fingerprints, 0 to 1."""

    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        for step in (4, 2, 1):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, step))
        return F.bit_count(bits.bitwiseAND(F.lit(0x0101010101010101)))

    equal = 1 - F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda x, y: x + y) / F.lit(float(BINS))
    chance = 2.0**-BITS
    estimate = F.greatest((equal - chance) / (1 - chance), F.lit(0.0))
    return F.when((F.size(a) > 0) & (F.size(b) > 0), estimate).otherwise((F.size(a) == F.size(b)).cast("double"))


def shown(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal text."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def beside_next(docs: DataFrame) -> DataFrame:
    """Every document's ``fingerprint``, and start (``head``) and fingerprint of the next one by descending ``doc_id``.

    The last is followed by the first.  ``head`` holds at least half as many characters as
    ``text``, if there are so many.  A null ``doc_id`` comes last.  Rows that share a ``doc_id``
    share the next document; if several rows have the next id, the first text by order counts.
    """
    scratch = Scratch(docs.sparkSession, "fingerprints")
    rows = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("key"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ids = rows.groupBy("key").agg(F.max(F.floor(F.char_length("text") / 2)).cast("int").alias("half")).withColumn("all", F.lit(0))
    ids = scratch.keep(numbering.numbered_in_order(ids, "all", [F.col("key").try_cast("long").desc_nulls_last()], "number", scratch), "order")
    following = ids.select(F.col("key").alias("next"), F.pmod(F.col("number") - 1, F.lit(max(ids.count(), 1))).alias("number"))
    pairs = ids.join(following, "number").select(F.col("key").alias("before"), "next", "half")

    known = with_fingerprint(rows, "text", "fingerprint")
    heads = known.join(pairs, F.col("key") == F.col("next")).select(F.col("before").alias("key"), F.struct(F.substring("text", F.lit(1), F.col("half")).alias("head"), "fingerprint").alias("next"))
    return known.join(heads.groupBy("key").agg(F.min("next").alias("next")), "key").select(
        F.when(F.col("key") != "", F.col("key")).cast("long").alias("doc_id"), "text", "fingerprint", "next.head", F.col("next.fingerprint").alias("next_fingerprint")
    )


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprint of every document of the folder, and its likeness to the next one and to a mixture of both.

    In the mixture the document's second half is replaced by the start of the next document.
    """
    rows = beside_next(spark.read.parquet(f"{source}/documents.parquet"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - half), F.substring("head", F.lit(1), half))
    rows = with_fingerprint(rows.withColumn("n_chars", F.char_length("text")).withColumn("edited", edited), "edited", "edited_fingerprint")
    return rows.select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        shown(F.col("fingerprint")).alias("fingerprint"),
        shown(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
