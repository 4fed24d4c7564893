"""Tables that are replaced as a whole.

Every publication is a fresh folder written by Spark.  It counts once Spark has finished it
(``_SUCCESS`` exists), so readers see the previous table until the next one is complete, and
a stopped run leaves no half-written table in sight.  Earlier versions stay on disk for
readers that still use them; remove them when no such reader is left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PREFIX = "version-"


def _versions(spark: SparkSession, folder: str, pattern: str) -> list[int]:
    """Numbers of the versions under ``folder`` whose path matches ``pattern``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{_PREFIX}*{pattern}")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(int(str(status.getPath()).rsplit(_PREFIX, 1)[1].split("/")[0]) for status in found)


def read(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The newest complete version, or an empty table when nothing was published yet."""
    done = _versions(spark, folder, "/_SUCCESS")
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/{_PREFIX}{done[-1]:08d}").select(*schema.names)


def publish(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the new version of the table in ``folder`` and return it as read back.

    Rows are gathered by partition first, so a day gets a few files and not one per task;
    adaptive execution splits a partition that holds a large share of the rows.
    Of two writers that start at the same version one fails and changes nothing.
    """
    folder = folder.rstrip("/")
    number = max(_versions(df.sparkSession, folder, ""), default=0) + 1
    path = f"{folder}/{_PREFIX}{number:08d}"
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    rows.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
