"""Streaming jobs: statement import, KPI windows, credit alerts, labour
timers and depreciation posting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import MONEY
from ..operators.workshop import labour_hours
from ..sources.schemas import SCHEMAS
from ..sources.statements import LINE_COLUMNS, import_statements


def table_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except Exception as e:  # nothing written yet
        if any(s in str(e) for s in ("PATH_NOT_FOUND", "does not exist", "UNABLE_TO_INFER_SCHEMA")):
            return None
        raise


BUCKETS = 16  # folders by hash of an id, of which a batch reads only those of its own ids


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def _earlier(batch: DataFrame, batch_id: int, path: str) -> DataFrame | None:
    """What earlier batches stored in the buckets that ``batch`` (with its
    column ``bucket``) has rows in. Rows of the same batch come from an attempt
    that failed, and are left out."""
    stored = table_or_none(batch.sparkSession, path)
    if stored is None:
        return None
    touched = [r[0] for r in batch.select("bucket").distinct().collect()]  # BUCKETS rows at most
    return stored.filter(F.col("bucket").isin(touched) & (F.col("batch_id") < batch_id))


def _store(rows: DataFrame, path: str) -> None:
    rows.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(path)


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_stream(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    """Run ``stream`` over everything available now through ``handler``
    (a foreachBatch function) with progress kept at ``checkpoint``. State
    of de-duplication and windows can span years of feed, so it is kept in
    RocksDB (on local disk, spilled and snapshotted to the checkpoint)
    unless the session chose a state store already."""
    spark = stream.sparkSession
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) or \
            spark.conf.get("spark.sql.streaming.stateStore.providerClass").endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    q = (stream.writeStream.outputMode(mode).foreachBatch(handler)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


# --- bank statements ---------------------------------------------------------

def stream_statements(spark: SparkSession, source: str, partners: DataFrame, as_of, out_dir: str,
                      max_files_per_trigger: int | None = None) -> str:
    """Import statement files as they arrive under ``source`` (a path or
    glob of Parquet files with the statement file schema). Lines go to
    ``out_dir/lines``, partitioned by ``status`` (accepted or rejected) and
    written in one job per micro-batch; files whose id is already in the
    table are skipped, so each file is imported once."""
    reader = spark.readStream.schema(SCHEMAS["statement_files"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.parquet(source)
    table = f"{out_dir}/lines"

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(["file_id"])
        done = table_or_none(spark, table)
        if done is not None:
            new = new.join(done.select("file_id").distinct(), "file_id", "left_anti")
        lines = import_statements(new, partners, as_of)
        status = F.when(F.col("reject_reason").isNull(), "accepted").otherwise("rejected")
        lines.withColumn("status", status).write.mode("append").partitionBy("status").parquet(table)

    run_stream(files, handle, f"{out_dir}/_progress")
    return table


def statement_lines(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*LINE_COLUMNS)


# --- KPI windows --------------------------------------------------------------

def stream_kpis(spark: SparkSession, source: str, out_dir: str) -> str:
    """Per company and day of ``write_date``: versions written and their debit
    and credit. Exact repeats count once, however late they come.

    Each batch looks for repeats among the stored keys in the buckets of its own
    line ids, and appends sums of what is new. A window's value is the sum over
    all batches, so a busy day is never read again, no row is too late, and no
    state grows in memory."""
    rows = (spark.readStream.schema(SCHEMAS["journal_lines"]).parquet(source)
            .select("id", "company_id", "debit", "credit", "write_date"))
    versions, table = f"{out_dir}/versions", f"{out_dir}/windows"

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(["id", "write_date"]).withColumns({"bucket": _bucket("id"), "batch_id": F.lit(batch_id)})
        earlier = _earlier(new, batch_id, versions)
        if earlier is not None:
            new = new.join(earlier.select("id", "write_date"), ["id", "write_date"], "left_anti")
        (new.groupBy("company_id", F.to_date("write_date").alias("window_start"), "batch_id").agg(
            F.count(F.lit(1)).alias("rows"), F.sum("debit").alias("debit"), F.sum("credit").alias("credit"))
         .write.mode("append").parquet(table))
        _store(new.select("id", "write_date", "batch_id", "bucket"), versions)

    run_stream(rows, handle, f"{out_dir}/_progress")
    return table


def current_windows(spark: SparkSession, table: str) -> DataFrame:
    """The value of each (company, window) after all batches. A batch that was
    tried twice left the same sums twice, which count once."""
    parts = spark.read.parquet(table).dropDuplicates(["company_id", "window_start", "batch_id"])
    return parts.groupBy("company_id", "window_start").agg(
        F.sum("rows").alias("rows"), F.sum("debit").cast(MONEY).alias("debit"), F.sum("credit").cast(MONEY).alias("credit"))


# --- account balances ---------------------------------------------------------

BALANCE_KEYS = ["company_id", "account_id", "partner_id", "month"]


def stream_account_balances(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> str:
    """Monthly balances per account and partner while line versions arrive, in
    any order.

    The latest version of each line is stored by bucket of its id. A batch
    compares its lines with those stored, and appends what changes: the new
    version's amounts, and the old one's taken back where it counted. A balance
    is the sum over all batches."""
    reader = spark.readStream.schema(SCHEMAS["journal_lines"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    latest = lambda df, columns: df.groupBy("id").agg(F.max_by(F.struct(*columns), "write_date").alias("v"))
    values = ["write_date", "state", "company_id", "account_id", "partner_id", "date", "debit", "credit"]
    lines, table = f"{out_dir}/lines", f"{out_dir}/changes"

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = latest(batch, values).withColumn("bucket", _bucket("id"))
        earlier = _earlier(new, batch_id, lines)
        if earlier is None:
            new = new.withColumn("old", F.lit(None).cast(new.schema["v"].dataType))
        else:
            new = new.join(latest(earlier, values).withColumnRenamed("v", "old"), "id", "left").filter(
                "old IS NULL OR v.write_date > old.write_date")
        sides = F.array(F.struct(F.lit(1).alias("sign"), F.col("v").alias("v")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("v")))
        total = lambda c: F.sum(F.col("sign") * c)
        (new.select(F.inline(sides)).filter("v.state = 'posted' AND v.account_id IS NOT NULL")
         .select("sign", "v.*", F.trunc("v.date", "month").alias("month"))
         .groupBy(*BALANCE_KEYS).agg(total(F.lit(1)).alias("lines"), total(F.col("debit")).alias("debit"), total(F.col("credit")).alias("credit"))
         .withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(table))
        _store(new.select("id", "v.*", F.lit(batch_id).alias("batch_id"), "bucket"), lines)

    run_stream(reader.parquet(source), handle, f"{out_dir}/_progress")
    return table


def current_balances(spark: SparkSession, table: str) -> DataFrame:
    """Balances with at least one line after all batches."""
    parts = spark.read.parquet(table).dropDuplicates([*BALANCE_KEYS, "batch_id"])
    return parts.groupBy(*BALANCE_KEYS).agg(
        F.sum("lines").alias("lines"), F.sum("debit").cast(MONEY).alias("debit"), F.sum("credit").cast(MONEY).alias("credit")).filter("lines > 0")


# --- credit alerts --------------------------------------------------------------

def stream_credit_alerts(spark: SparkSession, source: str, exposure: DataFrame, out_dir: str) -> str:
    """As job cards arrive, alert those whose customer is at or over the
    warning or blocking threshold; the exposure is a static table joined
    to each micro-batch. A job id already alerted is not alerted again."""
    jobs = spark.readStream.schema(SCHEMAS["jobs"]).parquet(source)
    flagged = exposure.filter(F.col("status").isin("warning", "blocked")).select("partner_id", "due", "status")
    table = f"{out_dir}/alerts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(["id"]).select(F.col("id").alias("job_id"), "partner_id")
        done = table_or_none(spark, table)
        if done is not None:
            new = new.join(done.select("job_id"), "job_id", "left_anti")
        new.join(flagged, "partner_id").select(
            "job_id", "partner_id", "due", "status").write.mode("append").parquet(table)

    run_stream(jobs, handle, f"{out_dir}/_progress")
    return table


# --- depreciation posting ---------------------------------------------------------

class EntryPoster:
    """Posts entries into ``table`` keyed by ``(entry_key, side)``: each
    run appends only keys not posted before, so runs with a later date add
    only new entries and a rerun of a failed run adds nothing twice."""

    def __init__(self, spark: SparkSession, table: str):
        self.spark, self.table = spark, table

    def posted(self) -> DataFrame | None:
        return table_or_none(self.spark, self.table)

    def post(self, entries: DataFrame) -> None:
        done = self.posted()
        new = entries if done is None else entries.join(done.select("entry_key", "side"), ["entry_key", "side"], "left_anti")
        new.write.mode("append").parquet(self.table)


# --- labour timers ------------------------------------------------------------------

def stream_labour_hours(spark: SparkSession, source: str, schema: str, out_dir: str) -> str:
    """Worked hours per timesheet from a stream of timer events
    (``event_id, timesheet_id, ts, action``). Events are stored as they come,
    in any order, by bucket of their timesheet; the timesheets they touch are
    computed again by the batch operator and appended with the batch id once they
    have ended."""
    stored, table = f"{out_dir}/events", f"{out_dir}/hours"

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.withColumns({"bucket": _bucket("timesheet_id"), "batch_id": F.lit(batch_id)})
        earlier, events = _earlier(new, batch_id, stored), batch
        if earlier is not None:
            events = batch.unionByName(earlier.select(batch.columns).join(batch.select("timesheet_id").distinct(), "timesheet_id", "left_semi"))
        (labour_hours(events.dropDuplicates(["event_id"])).filter(F.col("end_ts").isNotNull())
         .withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(table))
        _store(new, stored)

    run_stream(spark.readStream.schema(schema).parquet(source), handle, f"{out_dir}/_progress")
    return table


def current_hours(spark: SparkSession, table: str) -> DataFrame:
    """Latest hours of each ended timesheet."""
    h = spark.read.parquet(table)
    latest = F.max_by(F.struct(*[c for c in h.columns if c not in ("timesheet_id", "batch_id")]), "batch_id")
    return h.groupBy("timesheet_id").agg(latest.alias("v")).select("timesheet_id", "v.*")
