"""Session settings the jobs rely on, and the shared folder they write to.

Jobs never assume a machine-local folder: whatever they persist goes under the folder
the cluster names in ``spark.checkpoint.dir`` (or a folder the caller passes).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings that matter for the plans in this library: adaptive execution re-plans joins
# and partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", app: str = "leadtime", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session for local runs and tests; clusters bring their own."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def join_in_place(spark: SparkSession) -> None:
    """Let joins of this session use rows as they are dealt out already, by some of the join's keys.

    Otherwise Spark deals both sides out again by all keys.  It changes plans, never results.
    """
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for the jobs' own tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When the
    session names neither, the jobs keep their tables beside the managed tables, under
    the session's ``spark.sql.warehouse.dir``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a local SparkContext (Spark Connect)
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_leadtime"
    return root.rstrip("/")


# Raised whenever the rows that a resumable job writes change their meaning.
WRITTEN_VERSION = 1


def source_folder(spark: SparkSession, job: str, source: str) -> str:
    """A folder for ``job`` over the files now under ``source``.

    It follows from the files' paths, sizes and modification times: a stopped run finds its
    finished steps again, while added or replaced files start a folder of their own.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
    key = F.xxhash64("path", "length", F.unix_micros("modificationTime")).cast("decimal(38,0)")
    digest = hashlib.sha1(repr((source.rstrip("/"), *files.agg(F.count(F.lit(1)), F.sum(key)).first())).encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/leadtime/v{WRITTEN_VERSION}/{job}/{digest}"


def new_run_folder(spark: SparkSession, job: str, out: str | None = None) -> str:
    """A fresh folder for one run of ``job``: under ``out`` when given, else under the shared root."""
    base = out.rstrip("/") if out else f"{shared_root(spark)}/leadtime/{job}"
    return f"{base}/run-{uuid.uuid4().hex[:12]}"
