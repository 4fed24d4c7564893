"""Tables that an operator writes between its steps, in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadtime.session import new_run_folder


# A writing task holds a whole row group; rows of long texts would make it large.
ROW_GROUP_BYTES = 32 << 20


class Scratch:
    """A fresh folder for one run; stored tables outlive lost executors and cut the lineage."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = new_run_folder(spark, job)
        self.made: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written under ``name`` and read back."""
        path = f"{self.folder}/{name}"
        df.write.option("compression", "zstd").option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
        self.made.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this object wrote and nothing reads any more."""
        path = f"{self.folder}/{name}"
        if path in self.made:
            self.made.remove(path)
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
