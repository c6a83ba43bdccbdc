"""Streaming jobs: running aggregates kept current as the event log and the order feed grow.

Each job reads its input folder as a file stream with the declared schema,
keeps its state in a checkpoint folder and records every micro-batch's
changed rows in an append-only change log keyed by batch id.  A restart
resumes from the checkpoint; a batch replayed after a failure writes the
same rows again, and since the current result is the latest change per key,
a replayed batch is read once: nothing is lost or counted twice, and no
file is ever rewritten or deleted.

Late events are never dropped: state is kept per key without a watermark, as
files may be read in any order and long after they were written.  Redelivered
purchases are recognised by their ``event_id``, so that state grows with the
number of distinct purchases.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesops.operators.funnel import PURCHASE, STAGES
from salesops.sources.schemas import SALE_RECORDS, USER_EVENTS
from salesops.sources.workspace import job_dir

# The file source skips files older than this, counted from the newest it has seen.
MAX_FILE_AGE = "36500d"

# Part of every state folder name: a change to a job's state layout gets a new
# folder instead of meeting an incompatible checkpoint.
STATE_VERSION = "v3"

# Files taken per micro-batch, so a large backlog is worked off in bounded batches.
FILES_PER_BATCH = 256

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_path(data_dir: str, name: str) -> str:
    """Streaming location of table ``name``: a one-character glob on its path.

    The file stream source needs a folder or a pattern; the pattern matches
    the table whether it is a single Parquet file or a folder of part files.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet folder (or file) read as a stream, oldest files first; no file is too old."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def daily_stage_users(events: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Distinct users per (event day, funnel stage), updated as late events arrive.

    A (day, stage, user) triple is kept once in the deduplication state, then
    counted; repeated deliveries and repeated events change nothing.
    """
    triples = events.where(
        F.col("event_date").isNotNull()
        & F.col("user_id").isNotNull()
        & F.col("event_type").isin(list(stages))
    ).select(F.to_date("event_date").alias("event_day"), "event_type", "user_id")
    return (
        triples.dropDuplicates(["event_day", "event_type", "user_id"])
        .groupBy("event_day", "event_type")
        .agg(F.count(F.lit(1)).cast("long").alias("users"))
    )


def source_revenue(events: DataFrame) -> DataFrame:
    """Running purchase count and exact revenue per traffic source, redeliveries ignored."""
    purchases = (
        events.where((F.col("event_type") == PURCHASE) & F.col("traffic_source").isNotNull())
        .select("event_id", "traffic_source", "amount")
        .dropDuplicates(["event_id"])
    )
    return purchases.groupBy("traffic_source").agg(
        F.count(F.lit(1)).cast("long").alias("purchases"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
    )


def daily_sales(sales: DataFrame) -> DataFrame:
    """Running orders and exact revenue per calendar day of sale."""
    return sales.groupBy(F.to_date("sale_date").alias("sale_day")).agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
    )


def run_to_change_log(aggregate: DataFrame, out_dir: str, name: str) -> StreamingQuery:
    """Run ``aggregate`` in update mode until its input is drained.

    Each micro-batch's updated rows go to a new folder
    ``<out_dir>/changes/batch=<id>/attempt=<uuid>``; progress is checkpointed
    in ``<out_dir>/checkpoint``.  A batch replayed after a failure writes the
    same rows again under a new attempt, which ``latest_state`` reads as one.
    """
    changes = f"{out_dir}/changes"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.parquet(
            f"{changes}/batch={batch_id}/attempt={attempt}"
        )

    writer = (
        aggregate.writeStream.queryName(name)
        .outputMode("update")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
    )
    # State lives in RocksDB (local disk, checkpointed to the shared folder)
    # rather than on the JVM heap.  The setting is read when the query starts
    # and then kept in its checkpoint, so it is set for the start only.
    spark = aggregate.sparkSession
    previous = spark.conf.get(STATE_STORE_CONF, None)
    spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)
    try:
        query = writer.start()
    finally:
        if previous is None:
            spark.conf.unset(STATE_STORE_CONF)
        else:
            spark.conf.set(STATE_STORE_CONF, previous)
    query.awaitTermination()
    return query


def latest_state(spark: SparkSession, out_dir: str, keys: Sequence[str], schema) -> DataFrame:
    """The newest change per key from a change log written by ``run_to_change_log``."""
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    try:
        log = spark.read.schema(f"{fields}, _batch long").parquet(f"{out_dir}/changes/batch=*/attempt=*")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    newest = Window.partitionBy(*keys).orderBy(F.desc("_batch"))
    return (
        log.withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") == 1)
        .drop("_rank", "_batch")
    )


def _drain(spark: SparkSession, aggregate: DataFrame, out_dir: str, name: str, keys) -> DataFrame:
    run_to_change_log(aggregate, out_dir, name)
    return latest_state(spark, out_dir, keys, aggregate.schema)


def streaming_daily_stage_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per event day and stage, from the event log read as a stream."""
    events = read_stream(spark, stream_path(data_dir, "user_events"), USER_EVENTS, FILES_PER_BATCH)
    out_dir = job_dir(spark, f"streaming_daily_stage_users-{STATE_VERSION}", data_dir)
    return _drain(spark, daily_stage_users(events), out_dir, "daily_stage_users", ["event_day", "event_type"])


def streaming_source_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and revenue per traffic source, from the event log read as a stream."""
    events = read_stream(spark, stream_path(data_dir, "user_events"), USER_EVENTS, FILES_PER_BATCH)
    out_dir = job_dir(spark, f"streaming_source_revenue-{STATE_VERSION}", data_dir)
    return _drain(spark, source_revenue(events), out_dir, "source_revenue", ["traffic_source"])


def streaming_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per day, from the order feed read as a stream."""
    sales = read_stream(spark, stream_path(data_dir, "sale_records"), SALE_RECORDS, FILES_PER_BATCH)
    out_dir = job_dir(spark, f"streaming_daily_sales-{STATE_VERSION}", data_dir)
    return _drain(spark, daily_sales(sales), out_dir, "daily_sales", ["sale_day"])
