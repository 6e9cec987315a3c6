"""Streams over delivered order batches and landed order files.

Sources are file streams over a landing folder (one Parquet file per
delivered batch or per landed CSV file). Progress lives in the streaming
checkpoint; every sink write is keyed by batch id or epoch and overwrites
only its own partition, so a replayed micro-batch after a restart rewrites
the same rows instead of adding them twice.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thali.operators.cleaning import KEY_COLUMNS
from thali.plans.incremental import BatchMerger
from thali.schemas import DELIVERY_SCHEMA, FEED_LINE_SCHEMA, ORDER_COLUMNS, TEXT_COLUMNS
from thali.sources.csv_feed import PARSED_COLUMNS, REJECT_COLUMNS, parse_lines
from thali.sources.store import TableStore

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def listing_in_few_tasks(spark: SparkSession):
    """Let each task list many landed files while a stream is set up and started.

    Spark lists the files of a landing folder several times for each run, by
    default with a task for every file, which takes longer than reading them.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def delivery_stream(spark: SparkSession, landing: str, files_per_step: int = 1) -> DataFrame:
    """Delivered batches as a stream, ``files_per_step`` landed files per micro-batch."""
    return (spark.readStream.schema(DELIVERY_SCHEMA).option("maxFilesPerTrigger", files_per_step)
            .parquet(landing))


class StopRequested(RuntimeError):
    """Raised inside a micro-batch to stop a stream the way a failure would."""


def _guarded(handler, stop_after):
    calls = {"n": 0}

    def on_batch(df, epoch_id):
        if stop_after is not None and calls["n"] >= stop_after:
            raise StopRequested(f"stopped before epoch {epoch_id}")
        handler(df, epoch_id)
        calls["n"] += 1
    return on_batch


def _await(query) -> bool:
    """Wait for the stream; False when it stopped on request (the epoch stays uncommitted)."""
    try:
        query.awaitTermination()
        return True
    except Exception as exc:
        if "StopRequested" in str(exc) or "stopped before epoch" in str(exc):
            return False
        raise


def _run(stream: DataFrame, handler, checkpoint: str, stop_after: int = None) -> bool:
    """Run ``stream`` through ``handler`` until the landed input is consumed.

    ``stop_after`` fails the query after that many micro-batches, modelling a
    stopped job; a later run resumes from the checkpoint.
    """
    query = (stream.writeStream.foreachBatch(_guarded(handler, stop_after))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _await(query)


class DeliveryDedupStream:
    """Keep the first arrival of each order across all delivered batches.

    Each micro-batch is merged with the insert-only logic of
    :class:`thali.plans.incremental.BatchMerger` (untrimmed rows, seen keys
    kept in the stored segments). Optionally stores what each delivered batch
    adds to the orders and revenue of every month.
    """

    def __init__(self, store: TableStore, monthly: bool = False):
        self.store = store
        self.spark = store.spark
        self.merger = BatchMerger(store, trim=False, extra_columns=("batch_id", "delivered_at"))
        self.monthly = monthly

    def _handle(self, df: DataFrame, epoch_id: int) -> None:
        batch = df.withColumn("batch_id", F.col("batch_id").cast("long"))
        self.merger.step(batch)
        if self.monthly:
            ids = batch.select("batch_id").distinct()
            self._update_monthly(self.merger.segments().join(F.broadcast(ids), "batch_id", "left_semi"), epoch_id)

    MONTHLY_SCHEMA = "batch_id long, year int, month int, total_orders long, total_revenue decimal(20,2), epoch long"

    def _update_monthly(self, kept: DataFrame, epoch_id: int) -> None:
        rows = kept.withColumns({c: F.trim(c) for c in TEXT_COLUMNS}).where(F.col("order_date").isNotNull())
        for c in TEXT_COLUMNS:
            rows = rows.where(F.col(c).isNotNull())
        added = rows.groupBy("batch_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
            F.count(F.lit(1)).alias("total_orders"), F.sum("price_inr").cast("decimal(20,2)").alias("total_revenue"))
        (added.withColumn("epoch", F.lit(epoch_id).cast("long")).coalesce(1).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch")
         .parquet(self.store.path("monthly")))

    def run(self, landing: str, files_per_step: int = 1, stop_after: int = None) -> bool:
        self.merger.initialize()
        with listing_in_few_tasks(self.spark):
            return _run(delivery_stream(self.spark, landing, files_per_step), self._handle,
                        self.store.path("_checkpoint_dedup"), stop_after)

    def kept(self) -> DataFrame:
        """The kept rows: batch id, arrival time and the ten delivered values."""
        return self.merger.segments().where(F.col("batch_id").isNotNull()).select(
            "batch_id", "delivered_at", *ORDER_COLUMNS)

    def monthly_trend(self) -> DataFrame:
        """Orders and revenue per month over all batches so far."""
        return self.store.read("monthly", schema=self.MONTHLY_SCHEMA).groupBy("year", "month").agg(
            F.sum("total_orders").alias("total_orders"), F.sum("total_revenue").cast("decimal(20,2)").alias("total_revenue"))


class DailyWatermarkStream:
    """Daily order counts that ignore rows more than seven days older than the newest date seen.

    The watermark of a delivered batch is the newest order date of all earlier
    batches minus seven days, however many of them share its micro-batch; rows
    before it are dropped and counted. The watermark and the daily table are
    stored as one version per epoch, so a replayed epoch recomputes from the
    previous version. A day is final (``is_final``) once the watermark has
    passed it; its count can no longer change.
    """

    LATE_DAYS = 7

    def __init__(self, store: TableStore):
        self.store = store
        self.spark = store.spark

    def _latest(self, name: str, epoch_id: int):
        if not self.store.has_data(name):
            return None
        prev = self.store.read(name).where(F.col("epoch") < epoch_id)
        latest = prev.agg(F.max("epoch")).collect()[0][0]
        return None if latest is None else prev.where(F.col("epoch") == latest).drop("epoch")

    def _write(self, df: DataFrame, name: str, epoch_id: int) -> None:
        (df.withColumn("epoch", F.lit(epoch_id).cast("long")).coalesce(1).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch")
         .parquet(self.store.path(name)))

    def _handle(self, batch: DataFrame, epoch_id: int) -> None:
        state = self._latest("watermark", epoch_id)
        top = state.collect()[0]["newest"] if state is not None else None
        earlier = Window.orderBy("delivered_at", "batch_id").rowsBetween(Window.unboundedPreceding, -1)
        before = F.greatest(F.max("top").over(earlier), F.lit(top).cast("date"))
        marks = batch.groupBy("batch_id", "delivered_at").agg(F.max("order_date").alias("top")).select(
            "batch_id", "delivered_at", F.date_sub(before, self.LATE_DAYS).alias("mark"))
        rows = batch.where(F.col("order_date").isNotNull()).join(F.broadcast(marks), ["batch_id", "delivered_at"])
        late = F.coalesce(F.col("order_date") < F.col("mark"), F.lit(False))
        counted = rows.groupBy("order_date").agg(
            F.sum(F.when(~late, 1).otherwise(0)).cast("long").alias("total_orders"),
            F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("late_rows"))
        stats = counted.agg(F.max("order_date").alias("batch_newest"),
                            F.coalesce(F.sum("late_rows"), F.lit(0)).alias("late_rows")).collect()[0]
        newest = max([d for d in (top, stats["batch_newest"]) if d is not None], default=None)
        prev = self._latest("daily", epoch_id)
        delta = counted.where(F.col("total_orders") > 0).select("order_date", "total_orders")
        merged = delta if prev is None else prev.select("order_date", "total_orders").unionByName(delta)
        version = merged.groupBy("order_date").agg(F.sum("total_orders").cast("long").alias("total_orders"))
        if newest is not None:
            version = version.withColumn("is_final", F.col("order_date") < F.date_sub(F.lit(newest), self.LATE_DAYS))
        else:
            version = version.withColumn("is_final", F.lit(False))
        self._write(version, "daily", epoch_id)
        late_total = (state.collect()[0]["late_rows"] if state is not None else 0) + stats["late_rows"]
        self._write(self.spark.createDataFrame([(newest, late_total)], "newest date, late_rows long"),
                    "watermark", epoch_id)

    def run(self, landing: str, files_per_step: int = 1, stop_after: int = None) -> bool:
        with listing_in_few_tasks(self.spark):
            return _run(delivery_stream(self.spark, landing, files_per_step), self._handle,
                        self.store.path("_checkpoint_daily"), stop_after)

    @property
    def dropped(self) -> int:
        """Rows dropped as late so far."""
        state = self._latest("watermark", 1 << 62)
        return 0 if state is None else state.collect()[0]["late_rows"]

    def daily(self) -> DataFrame:
        return self._latest("daily", 1 << 62).select("order_date", "total_orders")


def daily_orders_with_watermark(deliveries: DataFrame) -> DataFrame:
    """The same daily counts computed in one batch job, for checking the stream.

    Batches are ranked by arrival; each batch's watermark is the newest order
    date of all earlier batches minus seven days (a running max over the
    small per-batch table), and rows before their batch's watermark drop.
    """
    per_batch = deliveries.groupBy("batch_id", "delivered_at").agg(F.max("order_date").alias("top"))
    w = Window.orderBy("delivered_at", "batch_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select("batch_id", F.date_sub(F.max("top").over(w), 7).alias("mark"))
    rows = deliveries.where(F.col("order_date").isNotNull()).join(F.broadcast(marks), "batch_id")
    kept = rows.where(F.col("mark").isNull() | (F.col("order_date") >= F.col("mark")))
    return kept.groupBy("order_date").agg(F.count(F.lit(1)).alias("total_orders"))


class FeedIngestStream:
    """Ingest landed order files as they arrive, with a quarantine for malformed lines."""

    def __init__(self, store: TableStore):
        self.store = store
        self.spark = store.spark

    def _handle(self, lines: DataFrame, epoch_id: int) -> None:
        parsed = parse_lines(lines).withColumn("epoch", F.lit(epoch_id).cast("long"))
        parsed = parsed.withColumn(
            "load_status", F.when(F.col("reason").isNull(), "ok").otherwise("rejected"))
        (parsed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch", "load_status").parquet(self.store.path("ingested")))

    def run(self, landing: str, files_per_step: int = 1, stop_after: int = None) -> bool:
        with listing_in_few_tasks(self.spark):
            stream = (self.spark.readStream.schema(FEED_LINE_SCHEMA).option("maxFilesPerTrigger", files_per_step)
                      .parquet(landing))
            return _run(stream, self._handle, self.store.path("_checkpoint_feed"), stop_after)

    def staged(self) -> DataFrame:
        return self.store.read("ingested").where(F.col("load_status") == "ok").select(*PARSED_COLUMNS)

    def rejects(self) -> DataFrame:
        return self.store.read("ingested").where(F.col("load_status") == "rejected").select(*REJECT_COLUMNS)
