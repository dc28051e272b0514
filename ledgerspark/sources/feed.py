"""The journal-line change feed merged into a current lines table.

The feed delivers one row per version of a line. The current table keeps,
per line id, the row with the greatest ``write_date``. Merging is a max per
key, so it does not depend on how the feed is split into batches, on their
order, or on a batch being applied twice: a restart simply re-applies the
last batch. Each applied batch writes a new table version and never rewrites
an older one; rows failing validation also go to a quarantine table with
their reason.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import SCHEMAS
from .tables import JOURNAL_COLUMNS, current_lines

# Validation reasons, in the order they are tested.
REJECT_REASONS = ["negative_amount", "both_sides", "missing_account", "unknown_account", "unbalanced_move"]
CURRENT = T.StructType([*SCHEMAS["journal_lines"].fields, T.StructField("valid", T.BooleanType()), T.StructField("reject_reason", T.StringType())])
VERSIONS = "bucket int, folder string, accounts string, version int"


def validate_lines(current: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``reject_reason`` (first failing rule, else null) and ``valid``."""
    acc = F.broadcast(accounts.select(F.col("id").alias("_acc_id"), F.col("company_id").alias("_acc_co"),
                                      F.lit(True).alias("_known")))
    j = current.join(acc, (F.col("account_id") == F.col("_acc_id")) & (F.col("company_id") == F.col("_acc_co")), "left")
    moves = (current.filter(F.col("state") != "cancel").groupBy("move_id")
             .agg((F.sum("debit") != F.sum("credit")).alias("_unbalanced")))
    j = j.join(moves, "move_id", "left")
    reason = (F.when((F.col("debit") < 0) | (F.col("credit") < 0), "negative_amount")
              .when((F.col("debit") != 0) & (F.col("credit") != 0), "both_sides")
              .when(F.col("account_id").isNull() & (F.col("display_type") != "line_section"), "missing_account")
              .when(F.col("account_id").isNotNull() & F.col("_known").isNull(), "unknown_account")
              .when(F.coalesce("_unbalanced", F.lit(False)), "unbalanced_move"))
    out = j.withColumn("reject_reason", reason).withColumn("valid", F.col("reject_reason").isNull())
    return out.select(*JOURNAL_COLUMNS, "valid", "reject_reason")


def snapshot(feed: DataFrame, accounts: DataFrame) -> DataFrame:
    """The validated current lines table of a whole feed."""
    return validate_lines(current_lines(feed), accounts)


class CurrentLinesTable:
    """A current lines table under ``root``, a shared folder. Lines are kept in
    hash buckets of their move, so a move is checked within one bucket, and a
    batch rewrites only the buckets it touches:

    * ``root/current/<batch>/bucket=B`` holds what one batch wrote,
    * ``root/versions/version=N`` names the folder that counts for each bucket,
      written last, so a batch that stopped half-way is not seen,
    * ``root/quarantine/version=N`` holds the invalid rows of each version.

    A larger ``buckets`` suits a larger table; it is fixed by the first batch."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets

    def _live(self) -> tuple[int, str | None, dict[int, str | None]]:
        """The last version, the digest of its accounts and the folder of each bucket."""
        try:
            versions = self.spark.read.schema(VERSIONS).parquet(f"{self.root}/versions")
            last = versions.agg(F.max("version")).first()[0]
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            last = None  # no batch yet
        if last is None:
            return 0, None, dict.fromkeys(range(self.buckets))
        rows = versions.filter(F.col("version") == last).collect()  # one row for each bucket
        return last, rows[0]["accounts"], {r["bucket"]: r["folder"] for r in rows}

    def _read(self, folders) -> DataFrame:
        paths = [f for f in folders if f is not None]
        return self.spark.read.schema(CURRENT).parquet(*paths) if paths else self.spark.createDataFrame([], CURRENT)

    def current(self) -> DataFrame | None:
        version, _, live = self._live()
        return self._read(live.values()) if version else None

    def apply(self, batch: DataFrame, accounts: DataFrame) -> DataFrame:
        """Merge one feed batch and write the next version; returns it."""
        version, known, live = self._live()
        bucket = F.pmod(F.hash(F.coalesce("move_id", "id")), F.lit(len(live)))
        rows = batch.select(*JOURNAL_COLUMNS)
        digest = str(accounts.select(F.sum(F.xxhash64("id", "company_id").cast("decimal(38,0)"))).first()[0])
        touched = set(live)
        if version and digest == known:
            # A line may have come from another move: its old bucket changes too.
            before = self._read(live.values()).join(rows.select("id"), "id", "left_semi")
            both = rows.select(bucket.alias("bucket")).union(before.select(bucket)).distinct()
            touched = {r["bucket"] for r in both.collect()}  # at most one row for each bucket
        if version:
            rows = self._read(live[b] for b in touched).select(*JOURNAL_COLUMNS).unionByName(rows)
        folder = f"{self.root}/current/{uuid.uuid4().hex}"
        # By ranges, so that one very large move does not end up in one task.
        (snapshot(rows, accounts).withColumn("bucket", bucket).repartitionByRange("bucket", "id")
         .write.partitionBy("bucket").parquet(folder))
        filled = {r["bucket"] for r in self.spark.read.schema("bucket int").parquet(folder).distinct().collect()}
        live |= {b: f"{folder}/bucket={b}" if b in filled else None for b in touched}
        (self.spark.createDataFrame([(b, f, digest, version + 1) for b, f in live.items()], VERSIONS).coalesce(1)
         .write.mode("append").partitionBy("version").parquet(f"{self.root}/versions"))
        invalid = self._read(live.values()).filter(~F.col("valid"))
        invalid.write.parquet(f"{self.root}/quarantine/version={version + 1}")
        return self._read(live.values())
