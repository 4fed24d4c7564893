"""Scans of the raw tables with their declared schemas.

A source is either a folder holding ``forecasts.parquet``, ``observations.parquet`` and
``requests.parquet`` (files or folders of files), or any format Spark can read, passed
with ``format`` and ``options``.  The scan keeps only the declared columns and casts them
to the declared types inside the same projection, so Catalyst still prunes unused
columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadtime import schema as S

# Stored types accepted for a declared type without loss: integer widening,
# float to double, and either timestamp flavour for an instant.
_WIDENINGS = {
    T.LongType(): (T.IntegerType(), T.ShortType(), T.ByteType()),
    T.IntegerType(): (T.ShortType(), T.ByteType()),
    T.DoubleType(): (T.FloatType(),),
    T.TimestampType(): (T.TimestampNTZType(),),
}


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores one with an incompatible type."""


def table_path(source: str, table: str) -> str:
    """Location of one table inside a source folder."""
    return f"{source.rstrip('/')}/{table}.parquet"


def conform(df: DataFrame, declared: T.StructType, strict: bool = False, name: str = "table") -> DataFrame:
    """Select the declared columns, cast to the declared types.

    Missing columns always fail.  With ``strict`` a stored type that is neither the
    declared type nor a lossless widening of it fails too; otherwise it is cast.
    A ``TIMESTAMP_NTZ`` column is read as a UTC wall clock, whatever the session zone.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in stored]
    if missing:
        raise SchemaMismatch(f"{name}: missing columns {missing}")
    if strict:
        bad = [
            f"{f.name} ({stored[f.name].simpleString()}, expected {f.dataType.simpleString()})"
            for f in declared.fields
            if stored[f.name] != f.dataType and stored[f.name] not in _WIDENINGS.get(f.dataType, ())
        ]
        if bad:
            raise SchemaMismatch(f"{name}: mistyped columns {bad}")
    cols = []
    for f in declared.fields:
        c = F.col(f.name)
        if stored[f.name] == f.dataType:
            cols.append(c)
        elif isinstance(f.dataType, T.TimestampType) and isinstance(stored[f.name], T.TimestampNTZType):
            cols.append(F.concat(c.cast("string"), F.lit("+00:00")).cast("timestamp").alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_table(
    spark: SparkSession,
    source: str,
    table: str,
    format: str = "parquet",
    strict: bool = False,
    **options,
) -> DataFrame:
    """Read one raw table (``forecasts``, ``observations`` or ``requests``) by its declared schema.

    For ``format="parquet"`` the source is the folder holding the tables; for other
    formats (``jdbc``, ``orc``, ``json`` ...) ``source`` is passed to ``load`` as given,
    or ignored when the options name the table themselves (``dbtable`` for JDBC).
    """
    declared = S.TABLES[table]
    reader = spark.read.format(format).options(**options)
    if format == "parquet":
        df = reader.load(table_path(source, table))
    elif format == "jdbc":
        df = reader.load()
    else:
        df = reader.schema(declared).load(source)
    return conform(df, declared, strict=strict, name=table)


def read_forecasts(spark: SparkSession, source: str, format: str = "parquet", **options) -> DataFrame:
    return read_table(spark, source, "forecasts", format=format, **options)


def read_observations(spark: SparkSession, source: str, format: str = "parquet", **options) -> DataFrame:
    return read_table(spark, source, "observations", format=format, **options)


def read_requests(spark: SparkSession, source: str, format: str = "parquet", **options) -> DataFrame:
    return read_table(spark, source, "requests", format=format, **options)
