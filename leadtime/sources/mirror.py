"""Copying the operational database's tables into columnar files.

The source is read through Spark's JDBC connector, split into parallel reads of about
``ROWS_PER_PARTITION`` rows by ``row_id`` ranges between the table's least and greatest id, written
as Parquet files sorted into the same ``row_id`` ranges, and the copy's row count is
checked against the source's.  A folder of Parquet tables can stand in for the
database (``format="parquet"``), which runs the same copy and checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadtime import schema as S
from leadtime.sources.tables import conform, read_table

REPORT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("distinct_row_ids", T.LongType()),
    T.StructField("max_row_id", T.LongType()),
])

# Source table names in the operational database.
DATABASE_TABLES = {"forecasts": '"WeatherPrediction"', "observations": '"Weather"'}

# Rows per read and per written file, unless the caller sets the number of partitions.
ROWS_PER_PARTITION = 2_000_000


class CopyMismatch(RuntimeError):
    """The copy does not hold the rows the source reported."""


def partitions_for(rows: int) -> int:
    """Partitions that a table of this many rows is copied in."""
    return max(1, -(-rows // ROWS_PER_PARTITION))


def read_jdbc_split(spark: SparkSession, table: str, url: str, num_partitions: int | None = None, **options) -> tuple[DataFrame, int]:
    """Read one database table in ``num_partitions`` ``row_id`` ranges; returns rows and source count."""
    db_table = options.pop("dbtable", DATABASE_TABLES[table])
    bounds = (
        spark.read.format("jdbc").options(url=url, **options)
        .option("query", f"SELECT min(row_id) AS lo, max(row_id) AS hi, count(*) AS n FROM {db_table}")
        .load().collect()[0]
    )
    if bounds["n"] == 0:
        return spark.createDataFrame([], S.TABLES[table]), 0
    df = (
        spark.read.format("jdbc").options(url=url, **options)
        .option("dbtable", db_table)
        .option("partitionColumn", "row_id")
        .option("lowerBound", str(bounds["lo"]))
        .option("upperBound", str(int(bounds["hi"]) + 1))
        .option("numPartitions", str(num_partitions or partitions_for(int(bounds["n"]))))
        .load()
    )
    return conform(df, S.TABLES[table], name=table), int(bounds["n"])


def mirror_tables(spark: SparkSession, source: str, out: str, format: str = "parquet",
                  num_partitions: int | None = None, **options) -> DataFrame:
    """Copy forecasts and observations into ``out/<table>``; one report row per table."""
    report = []
    for table in ("forecasts", "observations"):
        if format == "jdbc":
            df, expected = read_jdbc_split(spark, table, num_partitions=num_partitions, **options)
        else:
            df = read_table(spark, source, table, format=format, **options)
            expected = df.count()
        target = f"{out.rstrip('/')}/{table}"
        df.repartitionByRange(num_partitions or partitions_for(expected), "row_id").write.mode("errorifexists").parquet(target)
        copy = spark.read.schema(S.TABLES[table]).parquet(target)
        stats = copy.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("row_id").alias("distinct_row_ids"),
            F.max("row_id").alias("max_row_id"),
        ).collect()[0]
        if stats["rows"] != expected:
            raise CopyMismatch(f"{table}: source has {expected} rows, copy has {stats['rows']}")
        report.append((table, stats["rows"], stats["distinct_row_ids"], stats["max_row_id"]))
    return spark.createDataFrame(report, REPORT)
