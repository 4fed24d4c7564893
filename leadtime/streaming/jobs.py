"""Continuous versions of the loading and serving jobs, on Structured Streaming.

Raw rows arrive as Parquet files in a landing folder and are read with the declared
schema.  Every query keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off; every sink takes a replayed micro-batch without
changing its result, so a restart neither loses nor duplicates rows.  ``run`` drives a query over everything that has arrived
(``availableNow``) and returns when it is done, which is how a scheduled job or a test
uses it; pass ``once=False`` to keep it running.

No stream keeps Spark state: each uses its output table as its state, so state never
grows beyond the output itself.  Deciding whether a ``row_id`` was loaded reads only the
days a batch touches, the freshest series keeps every micro-batch's winners and ranks them
when read, and the latest readings are ranked against the stored row of each station.
No watermark is set, because no row may be dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from leadtime import schema as S
from leadtime.functions.timegrid import FINE_WIDTH, HOUR, bucket_label, floor_to, utc_day
from leadtime.plans import loading
from leadtime.plans import requests as R
from leadtime.operators.ranking import first_per_group, freshest_per_bucket
from leadtime.plans.backfill import SERIES_SCHEMA
from leadtime.sources import published
from leadtime.sources.batches import Batches

COUNTS_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("hour_start", T.LongType()),
    T.StructField("readings", T.LongType()),
])


def landing_stream(spark: SparkSession, landing: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw rows of ``table`` arriving as Parquet files in ``landing``, oldest file first.

    A micro-batch takes all files that have arrived, or at most ``files_per_batch``.
    """
    reader = spark.readStream.schema(S.TABLES[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def run(query_builder, checkpoint: str, once: bool = True, name: str | None = None) -> StreamingQuery:
    """Start ``query_builder`` (a ``DataStreamWriter``) with its checkpoint; wait if ``once``."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def ingest(spark: SparkSession, landing: str, store: loading.Store, spec: loading.TableSpec, checkpoint: str,
           once: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Load arriving raw rows into the clean table; rejects go to quarantine, known ids are dropped."""

    def batch(df: DataFrame, epoch: int) -> None:
        loading.load(store, df, spec)

    stream = landing_stream(spark, landing, spec.name, files_per_batch)
    return run(stream.writeStream.foreachBatch(batch), checkpoint, once)


_LATEST_STORED = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("time", T.LongType()),
    *[T.StructField(S.MEASURE_OUTPUT_NAMES[m], T.DoubleType()) for m in S.MEASURES],
    T.StructField("__row_id", T.LongType()),
])


def latest_by_station(spark: SparkSession, landing: str, out: str, checkpoint: str,
                      once: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Keep every station's latest reading current as readings arrive.

    No streaming state is kept: the output table, one row per station, is the state.
    Each micro-batch takes its own latest row per station (greatest time, lowest
    ``row_id`` on ties), ranks it against the stored row, and publishes the result as a new
    version of the table.  A replayed batch yields the same version.
    """
    order = [F.col("time").desc(), F.col("__row_id").asc()]

    def batch(df: DataFrame, epoch: int) -> None:
        rows = df.where(F.col("station_id").isNotNull() & F.col("time").isNotNull())
        fresh = first_per_group(rows, ["station_id"], order=[F.col("time").desc(), F.col("row_id").asc()]).select(
            "station_id", "time", *[F.col(m).alias(S.MEASURE_OUTPUT_NAMES[m]) for m in S.MEASURES],
            F.col("row_id").alias("__row_id"),
        )
        stored = published.read(spark, out, _LATEST_STORED)
        published.publish(first_per_group(stored.unionByName(fresh), ["station_id"], order), out)

    stream = landing_stream(spark, landing, "observations", files_per_batch)
    return run(stream.writeStream.foreachBatch(batch), checkpoint, once)


def read_latest(spark: SparkSession, out: str) -> DataFrame:
    schema = T.StructType([T.StructField("station_id", T.LongType()), T.StructField("time", T.LongType()),
                           *[T.StructField(S.MEASURE_OUTPUT_NAMES[m], T.DoubleType()) for m in S.MEASURES]])
    return published.read(spark, out, schema)


# The stored winners keep the two hidden ranking keys beside the served columns.
_RANKED_SERIES = T.StructType([
    *SERIES_SCHEMA.fields,
    T.StructField("__dist", T.LongType()),
    T.StructField("__row_id", T.LongType()),
])


def freshest_buckets(spark: SparkSession, landing: str, out: str, checkpoint: str,
                      once: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Keep the freshest 15-minute series per station and model current as forecasts arrive.

    No streaming state is kept.  Each micro-batch stores its own winners per station, model
    and label, partitioned by the label's UTC day; ``read_series`` ranks the stored winners.
    A revision arriving days late therefore still replaces a worse row, without any
    watermark, and winners stored twice by a replay change nothing.
    """
    table = Batches(spark, out)

    def batch(df: DataFrame, epoch: int) -> None:
        t = F.col("predicted_time")
        rows = (
            df.where(F.col("station_id").isNotNull() & t.isNotNull() & F.col("model_name").isin(*S.MODELS))
            .withColumn("label", bucket_label(t, FINE_WIDTH))
        )
        winners = freshest_per_bucket(rows, ["station_id", "model_name"]).select(
            "station_id", "model_name", F.col("label").alias("predictedTime"),
            F.col("prediction_offset").alias("predictionOffset"),
            *[F.col(m).alias(S.MEASURE_OUTPUT_NAMES[m]) for m in S.MEASURES],
            F.abs(t - F.col("label")).alias("__dist"), F.col("row_id").alias("__row_id"),
        )
        table.write(winners.withColumn("day", utc_day("predictedTime")), partition_by=["day"])

    stream = landing_stream(spark, landing, "forecasts", files_per_batch)
    return run(stream.writeStream.foreachBatch(batch), checkpoint, once)


def read_series(spark: SparkSession, out: str) -> DataFrame:
    """The live series: per station, model and label the best of all stored winners."""
    order = [F.col("predictionOffset").asc_nulls_last(), F.col("__dist").asc(), F.col("__row_id").asc()]
    stored = Batches(spark, out).read(_RANKED_SERIES)
    return first_per_group(stored, ["station_id", "model_name", "predictedTime"], order).select(*SERIES_SCHEMA.names)


def hourly_counts(spark: SparkSession, landing: str, store: loading.Store, out: str, checkpoint: str,
                  once: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Keep distinct readings per station and clock hour current, late readings included.

    Each micro-batch first adds its new rows to the clean observation table, which drops
    known ``row_id``s.  Every batch of that table is then counted once, under its own name:
    one that a failure left uncounted is counted next time, and none twice.  ``read_counts``
    adds the batches up, so no unbounded set of seen ids is kept in streaming state.
    """
    spec = loading.OBSERVATIONS
    table = Batches(spark, out)

    def batch(df: DataFrame, epoch: int) -> None:
        loading.load(store, df, spec)
        clean = store.clean(spec)
        for name in sorted(set(clean.complete()) - set(table.complete())):
            hour = floor_to("time", HOUR).alias("hour_start")
            table.write(clean.read(spec.clean, [name]).groupBy("station_id", hour).agg(F.count(F.lit(1)).alias("readings")), name)

    stream = landing_stream(spark, landing, "observations", files_per_batch)
    return run(stream.writeStream.foreachBatch(batch), checkpoint, once)


def read_counts(spark: SparkSession, out: str) -> DataFrame:
    """Distinct readings per station and clock hour."""
    return Batches(spark, out).read(COUNTS_SCHEMA).groupBy("station_id", "hour_start").agg(F.sum("readings").alias("readings"))


def request_answers(spark: SparkSession, landing: str, forecasts: DataFrame, out: str, checkpoint: str,
                    once: bool = True, files_per_batch: int | None = None, index: DataFrame | None = None) -> StreamingQuery:
    """Answer forecast calls as they are logged, against the current forecast table.

    Each micro-batch of calls is validated; invalid calls go to a quarantine, valid ones are
    answered by the same plan as the batch job, with the forecast scan limited to the span
    of the batch's windows (a micro-batch holds recent calls, so most row groups are
    skipped).  While the forecasts stay as they are, pass their stored ``index`` (see
    ``leadtime.plans.requests``), or every micro-batch shuffles them again.  Both are stored under the micro-batch's number, so a replay adds nothing;
    ``out`` belongs to one ``checkpoint``.
    """
    table, rejects = Batches(spark, f"{out}/answers"), Batches(spark, f"{out}/quarantine")

    def batch(df: DataFrame, epoch: int) -> None:
        validated = R.validate(df)
        rejects.write(validated.where(F.col("error").isNotNull()), str(epoch))
        table.write(R.forecasts_for_requests(validated, forecasts, prune_to_calls=True, index=index), str(epoch))

    stream = landing_stream(spark, landing, "requests", files_per_batch)
    return run(stream.writeStream.foreachBatch(batch), checkpoint, once)


ANSWER_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("predictedTime", T.LongType()),
    T.StructField("predictionOffset", T.IntegerType()),
    *[T.StructField(S.MEASURE_OUTPUT_NAMES[m], T.DoubleType()) for m in S.MEASURES],
])


def read_answers(spark: SparkSession, out: str) -> DataFrame:
    return Batches(spark, f"{out}/answers").read(ANSWER_SCHEMA)
