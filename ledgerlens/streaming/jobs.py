"""Streaming ledger jobs over watched folders of raw export files."""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType

from ledgerlens.functions.calendar import year_month
from ledgerlens.operators import cash as K
from ledgerlens.operators import intake as V
from ledgerlens.operators.quality import row_fingerprint
from ledgerlens.sources import ledgers as L
from ledgerlens.sources.raw import RAW_SCHEMAS
from ledgerlens.sources.store import append_batch, read_appended
from ledgerlens.streaming.snapshots import latest_snapshot, snapshot_writer
from ledgerlens.vocab import DATE_FLOOR

_MONEY = "decimal(28,2)"
_KG = "decimal(28,3)"

#: Most bytes of files that one micro-batch reads, unless it is a single larger file.
BATCH_BYTES = 4 * 1024**3


def read_raw_stream(spark: SparkSession, folder: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw export files as they arrive in ``folder`` (a path or glob), oldest first.

    A micro-batch takes the files that wait, up to ``BATCH_BYTES``, so that many
    tasks share them; ``files_per_trigger`` sets a number of files instead.
    """
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(RAW_SCHEMAS[table]).option(*limit).parquet(folder)


def _start(df: DataFrame, checkpoint: str, available_now: bool, **kw) -> StreamingQuery:
    w = df.writeStream.option("checkpointLocation", checkpoint)
    if "output_mode" in kw:
        w = w.outputMode(kw["output_mode"])
    if "foreach_batch" in kw:
        w = w.foreachBatch(kw["foreach_batch"])
    if "partition_by" in kw:
        w = w.partitionBy(*kw["partition_by"])
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    if "path" in kw:
        return w.format("parquet").start(kw["path"])
    return w.start()


def _stream_name(checkpoint: str) -> str:
    """Tells the batches of several streams into one store apart."""
    return hashlib.sha1(checkpoint.encode()).hexdigest()[:12]


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries to finish; re-raise a query's failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


# ------------------------------------------------------------------ monthly revenue

def _finish_revenue(batch: DataFrame) -> DataFrame:
    return batch.select(
        "month",
        F.coalesce(F.col("revenue"), F.lit(0)).cast(_MONEY).alias("revenue"),
        F.coalesce(F.col("quantity"), F.lit(0)).cast(_KG).alias("quantity"),
        F.col("transactions").cast("bigint"),
    )


def start_sales_monthly_revenue(spark: SparkSession, incoming: str, checkpoint: str, sink: str,
                                available_now: bool = True, files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Monthly revenue kept current as sales lines arrive; late lines update their month."""
    kept = L.kept(L.classify_sales(read_raw_stream(spark, incoming, "sale_entries", files_per_trigger)),
                  L.SALES_COLUMNS)
    agg = kept.where(F.col("date").isNotNull()).groupBy(year_month("date").alias("month")).agg(
        F.sum("total_price").alias("revenue"), F.sum("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("transactions"))
    return [_start(agg, checkpoint, available_now, output_mode="complete",
                   foreach_batch=snapshot_writer(sink, _finish_revenue))]


def read_sales_monthly_revenue(spark: SparkSession, sink: str) -> DataFrame | None:
    return latest_snapshot(spark, sink)


# ------------------------------------------------------------------ daily harvest volume

def _finish_daily(batch: DataFrame) -> DataFrame:
    return batch.select("date", F.coalesce(F.col("volume"), F.lit(0)).cast(_KG).alias("volume"),
                        F.col("events").cast("bigint"))


def start_harvest_daily_volume(spark: SparkSession, incoming: str, checkpoint: str, sink: str,
                               available_now: bool = True, files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Daily harvested kilograms from line-harvest records as they arrive."""
    lines = L.clean_harvest_lines(read_raw_stream(spark, incoming, "greenhouse_harvests", files_per_trigger))
    agg = lines.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.sum("total").alias("volume"), F.count(F.lit(1)).alias("events"))
    return [_start(agg, checkpoint, available_now, output_mode="complete",
                   foreach_batch=snapshot_writer(sink, _finish_daily))]


def read_harvest_daily_volume(spark: SparkSession, sink: str) -> DataFrame | None:
    return latest_snapshot(spark, sink)


# ------------------------------------------------------------------ cash balance

def start_cash_balance(spark: SparkSession, deposits_in: str, withdrawals_in: str, checkpoint: str,
                       sink: str, available_now: bool = True, files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Monthly cash position and running balance from two arriving ledgers.

    Rejected rows of each ledger stream to ``<sink>/rejects/<ledger>`` with
    their reason through the exactly-once file sink.
    """
    dep = L.classify_deposits(read_raw_stream(spark, deposits_in, "deposit_entries", files_per_trigger))
    wd = L.classify_withdrawals(read_raw_stream(spark, withdrawals_in, "withdrawal_entries", files_per_trigger))

    def monthly(c: DataFrame, kind: str) -> DataFrame:
        k = L.kept(c, ("date", "amount")).where(F.col("date").isNotNull())
        d = F.col("amount") if kind == "d" else F.lit(None).cast("decimal(18,2)")
        w = F.col("amount") if kind == "w" else F.lit(None).cast("decimal(18,2)")
        return k.select(year_month("date").alias("month"), d.alias("dep"), w.alias("wd"))

    agg = monthly(dep, "d").unionByName(monthly(wd, "w")).groupBy("month").agg(
        F.sum("dep").alias("deposits"), F.sum("wd").alias("withdrawals"))
    queries = [_start(agg, f"{checkpoint}/balance", available_now, output_mode="complete",
                      foreach_batch=snapshot_writer(f"{sink}/balance", K.cash_position_from_totals))]
    for name, c in (("deposits", dep), ("withdrawals", wd)):
        queries.append(_start(L.rejects(c), f"{checkpoint}/rejects_{name}", available_now,
                              path=f"{sink}/rejects/{name}"))
    return queries


def read_cash_balance(spark: SparkSession, sink: str) -> DataFrame | None:
    return latest_snapshot(spark, f"{sink}/balance")


# ------------------------------------------------------------------ re-paste filter

def start_sales_dedup(spark: SparkSession, incoming: str, checkpoint: str, sink: str,
                      available_now: bool = True, files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Pass each sales line unless an earlier line had exactly the same cells.

    Lines are known by a fingerprint of their raw cells.  The first copy in a
    batch passes unless the sink holds its fingerprint already, so what has
    been seen is kept in the sink itself.  Files have to arrive in the order of
    their lines.
    """
    raw = read_raw_stream(spark, incoming, "sale_entries", files_per_trigger)
    stream = _stream_name(checkpoint)

    def commit(batch: DataFrame, epoch: int) -> None:
        passed = read_appended(batch.sparkSession, sink)
        fp = row_fingerprint(batch)
        if passed is None or passed.schema["fp"].dataType == BinaryType():  # older sinks go on with text
            fp = F.unhex(fp)
        first = batch.withColumn("fp", fp).groupBy("fp").agg(
            F.min_by(F.struct(*batch.columns), "line_no").alias("line")).select("fp", "line.*")
        if passed is not None:
            first = first.join(passed.select("fp"), "fp", "left_anti")
        append_batch(first, sink, f"{stream}-epoch-{epoch:012d}")

    return [_start(raw, checkpoint, available_now, foreach_batch=commit)]


def read_sales_dedup(spark: SparkSession, sink: str) -> DataFrame:
    return read_appended(spark, sink).select(*RAW_SCHEMAS["sale_entries"].names)


# ------------------------------------------------------------------ continuous cost intake

VALIDATED_COST_COLUMNS = ["row_id", "date", "item", "category", "total_cost", "source_of_funds",
                       "entered_by", "reject_reason"]


def start_cost_intake(spark: SparkSession, incoming: str, funding_rules: DataFrame, checkpoint: str,
                      store: str, today: _dt.date, floor: _dt.date = DATE_FLOOR,
                      available_now: bool = True, files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Validate cost submissions as they arrive; each micro-batch appends its
    accepted rows to the ledger, its rejects to quarantine and every verdict
    to ``validated``, once per batch id even when a batch is replayed."""
    raw = read_raw_stream(spark, incoming, "cost_entries", files_per_trigger)
    validated = V.intake_costs(raw, funding_rules, today, floor)

    stream = _stream_name(checkpoint)

    def commit(batch: DataFrame, epoch: int) -> None:
        batch = V.with_entry_key(batch).persist()
        bid = f"{stream}-epoch-{epoch:012d}"
        ok = V.stamp_audit(V.accepted(batch, VALIDATED_COST_COLUMNS[:-1])).withColumn("year", F.year("date"))
        append_batch(ok, f"{store}/ledgers/costs", bid, ("year",))
        append_batch(V.rejected(batch), f"{store}/quarantine/costs", bid)
        append_batch(batch.select(*VALIDATED_COST_COLUMNS), f"{store}/validated/costs", bid)
        batch.unpersist()

    return [_start(validated, checkpoint, available_now, foreach_batch=commit)]


def read_cost_intake(spark: SparkSession, store: str) -> DataFrame:
    return read_appended(spark, f"{store}/validated/costs").select(*VALIDATED_COST_COLUMNS)


# ------------------------------------------------------------------ incremental typed ingest

def start_sales_ingest(spark: SparkSession, incoming: str, checkpoint: str, table: str,
                       available_now: bool = True, files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Clean newly arrived sales files and append them to the typed sales table.

    The file sink records every committed batch in its metadata log, so a
    restarted query neither skips a file nor appends one twice.
    """
    raw = read_raw_stream(spark, incoming, "sale_entries", files_per_trigger)
    kept = L.kept(L.classify_sales(raw), L.SALES_COLUMNS)
    return [_start(kept, checkpoint, available_now, output_mode="append", path=table,
                   partition_by=("year",))]


def read_sales_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*L.SALES_COLUMNS)
