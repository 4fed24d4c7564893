"""Token totals by source, language and tokenizer version, kept current by signed changes.

A change carries the row's image before and after it: an insert has no image before, a
delete none after, a revised count or a moved document has both.  A batch of changes shrinks
to one signed row per group and is stored under its batch id.  Totals are the sum of all
stored batches, so nothing is recounted, and a batch that is sent again counts once.

Null sources and languages are groups of their own; null and empty texts have no tokens but
count as documents.  Repeated rows count as often as they are sent.
"""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.llm import bpe
from leadtime.llm import textbatch as tb

KEYS = ["source", "lang", "tokenizer"]
IMAGE = "struct<source:string,lang:string,tokenizer:string,tokens:bigint>"
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def counted(docs: DataFrame, vocabulary: str, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``image``: what each document adds to the totals."""

    def count(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(bpe.token_ids(texts, vocabulary)[0]))

    tokens = tb.over_texts(F.col("text"), count, "bigint", bpe.SLICE_BYTES)
    return docs.select("doc_id", F.struct("source", "lang", F.lit(tokenizer).alias("tokenizer"), tokens.alias("tokens")).cast(IMAGE).alias("image"))


def inserts(images: DataFrame) -> DataFrame:
    """Changes that add new documents."""
    return images.select(F.lit(None).cast(IMAGE).alias("before"), F.col("image").alias("after"))


def deletes(images: DataFrame) -> DataFrame:
    """Changes that take documents out."""
    return images.select(F.col("image").alias("before"), F.lit(None).cast(IMAGE).alias("after"))


def revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changes from the old images to the new ones of the same ``doc_id``; ids on one side only are inserts or deletes."""
    return old.select("doc_id", F.col("image").alias("before")).join(new.select("doc_id", F.col("image").alias("after")), "doc_id", "full").select("before", "after")


def signed_totals(changes: DataFrame) -> DataFrame:
    """The net change per group."""
    sides = changes.select(F.inline(F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("before").alias("image")), F.struct(F.lit(1).alias("sign"), F.col("after").alias("image"))
    ))).where("image is not null")
    return sides.groupBy(*(F.col(f"image.{k}").alias(k) for k in KEYS)).agg(
        F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("image.tokens")).alias("tokens")
    )


class TokenRollup:
    """The stored batches under one shared folder.

    Each attempt at a batch writes a folder of its own, which counts once its write has
    completed; of several complete attempts at one batch a single one is read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _complete(self, batch: str = "*") -> dict[str, str]:
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/batch={batch}/attempt=*/_SUCCESS")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        attempts = sorted((str(f.getPath().getParent().toString()) for f in found), reverse=True)
        return {path.rsplit("/", 2)[1]: path for path in attempts}

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Add a batch of changes; False, without reading them, if the batch is already in."""
        batch = hashlib.sha256(batch_id.encode()).hexdigest()[:24]
        if self._complete(batch):
            return False
        signed_totals(changes).write.parquet(f"{self.folder}/batch={batch}/attempt={uuid.uuid4().hex}")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens per group over all batches; groups that are back to nothing are left out."""
        paths = list(self._complete().values())
        if not paths:
            return self.spark.createDataFrame([], TOTALS)
        stored = self.spark.read.schema(TOTALS).parquet(*paths)
        summed = stored.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return summed.where("documents <> 0 or tokens <> 0")
