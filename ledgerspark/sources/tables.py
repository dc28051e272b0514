"""Typed table readers and the change-feed merge that every ledger report
starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.reuse import reuse
from .schemas import SCHEMAS

JOURNAL_COLUMNS = [f.name for f in SCHEMAS["journal_lines"].fields]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the table's fixed schema when
    one is known (ERP tables), else with the file's own schema."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def current_lines(journal_lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest version of every journal line.

    The feed holds one row per version of a line; the current version is
    the row with the greatest ``write_date`` (rows equal in id and
    write_date are copies). ``columns`` lists what the caller needs, so the
    scan reads only those columns. The merge is one aggregation keyed on
    ``id`` with a partial (map-side) step, so repeated versions collapse
    before the shuffle, and the result is hash-partitioned by ``id`` for
    any later join on the line id. Given the current-lines table itself
    (it carries ``valid`` and ``reject_reason``), the merge is skipped, so
    a daily snapshot can serve many reports.
    """
    wanted = list(dict.fromkeys(["id", "write_date", *(columns or JOURNAL_COLUMNS)]))
    if {"valid", "reject_reason"} <= set(journal_lines.columns):
        # Already a current-lines table (written by the snapshot job): one
        # row per id, so reports on it skip the merge and its shuffle.
        return journal_lines.select(*wanted)
    rest = [c for c in wanted if c != "id"]
    latest = (journal_lines.select(*wanted)
              .groupBy("id")
              .agg(F.max_by(F.struct(*rest), "write_date").alias("_v")))
    return latest.select("id", *[F.col(f"_v.{c}").alias(c) for c in rest])


def merged_once(journal_lines: DataFrame, columns: list[str]) -> DataFrame:
    """The current lines in the layout of the current-lines table (not
    validated), written once, for jobs whose reports each start from them."""
    unchecked = {"valid": F.lit(None).cast("boolean"), "reject_reason": F.lit(None).cast("string")}
    return reuse(current_lines(journal_lines, columns).withColumns(unchecked), "current_lines")


def posted_lines(journal_lines: DataFrame, columns: list[str], with_account: bool = True) -> DataFrame:
    """Current lines in state ``posted`` (optionally with an account)."""
    cur = current_lines(journal_lines, list(dict.fromkeys(["state", "account_id", *columns])))
    cur = cur.filter(F.col("state") == "posted")
    if with_account:
        cur = cur.filter(F.col("account_id").isNotNull())
    return cur


def unique_rows(df: DataFrame, key: str = "id") -> DataFrame:
    """Drop delivered-twice copies: rows equal in ``key`` are copies."""
    return df.dropDuplicates([key])


def product_labels(products: DataFrame, lang: str) -> DataFrame:
    """Product name in ``lang`` (falling back to ``en_US``) and the label
    ``code - name`` (just the name when there is no code). Text is kept
    exactly as stored."""
    name = F.coalesce(F.try_element_at("name", F.lit(lang)), F.try_element_at("name", F.lit("en_US")))
    code = F.col("default_code")
    label = F.when(code.isNotNull() & (code != ""), F.concat_ws(" - ", code, name)).otherwise(name)
    return products.select(F.col("id").alias("product_id"), name.alias("name_resolved"), label.alias("label"))
