"""Bank statement files (CSV, OFX and QIF) parsed into statement lines.

Each uploaded file is one row holding the whole file text, so a file is
parsed inside its own row: it is split into transactions with Spark's
string and array functions and exploded with its position, which numbers
the transactions of a file without any shuffle. Partners are matched by
exact name against the partner table, aggregated per name first so a name
shared by several partners is reported as ambiguous.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import MONEY
from ..functions.periods import as_date
from .tables import current_lines

LINE_COLUMNS = ["file_id", "line_no", "format", "statement_name", "date", "amount", "amount_currency", "partner_name",
                "partner_id", "reject_reason"]


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def _has_text(c: Column) -> Column:
    """Anything but white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"\s+", "") != ""


def _amount(c: Column) -> Column:
    return F.when(_blank(c), F.lit(None)).otherwise(F.trim(c).try_cast(MONEY))


def _csv_lines(files: DataFrame, as_of) -> DataFrame:
    rows = F.filter(F.slice(F.split("content", "\r?\n"), 2, 1 << 30), _has_text)
    x = files.filter(F.col("format") == "csv").select("file_id", "format", F.posexplode(rows).alias("pos", "line"))
    f = F.split("line", ",")
    part = lambda i: F.get(f, i)
    date_txt = part(3)
    return x.select(
        "file_id", (F.col("pos") + 1).cast("int").alias("line_no"), "format", part(0).alias("statement_name"),
        F.when(_blank(date_txt), as_date(as_of)).otherwise(F.try_to_date(F.trim(date_txt), "yyyy-MM-dd")).alias("date"),
        _amount(part(1)).alias("amount"), _amount(part(2)).alias("amount_currency"),
        F.when(_blank(part(4)), F.lit(None)).otherwise(part(4)).alias("partner_name"),
        (F.size(f) < 5).alias("_bad"), _blank(part(1)).alias("_no_amount"), F.lit(False).alias("_match_exempt"))


def parse_statement_files(files: DataFrame, as_of) -> DataFrame:
    """All transactions of all files, before partner matching: one row per
    (file_id, line_no), with internal flags used for validation."""
    files = files.dropDuplicates(["file_id"])
    csv = _csv_lines(files, as_of)

    blocks = F.regexp_extract_all("content", F.lit(r"(?s)<STMTTRN>(.*?)</STMTTRN>"), F.lit(1))
    tag = lambda b, t: F.regexp_extract(b, f"<{t}>([^<\\r\\n]*)", 1)
    keep = lambda b: (F.trim(tag(b, "TRNTYPE")).isin("DEBIT", "CREDIT") &
                      F.coalesce(F.trim(tag(b, "TRNAMT")).try_cast(MONEY) != 0, F.lit(True)))
    ofx = files.filter(F.col("format") == "ofx").select(
        "file_id", "format", F.regexp_extract("content", r"<BANKID>([^<\r\n]*)", 1).alias("statement_name"),
        F.posexplode(F.filter(blocks, keep)).alias("pos", "blk"))
    dt = F.trim(tag(F.col("blk"), "DTPOSTED"))
    ofx = ofx.select(
        "file_id", (F.col("pos") + 1).cast("int").alias("line_no"), "format", "statement_name",
        F.when(_blank(dt), as_date(as_of)).otherwise(F.try_to_date(F.substring(dt, 1, 8), "yyyyMMdd")).alias("date"),
        _amount(tag(F.col("blk"), "TRNAMT")).alias("amount"), F.lit(None).cast(MONEY).alias("amount_currency"),
        tag(F.col("blk"), "NAME").alias("partner_name"), F.lit(False).alias("_bad"),
        _blank(tag(F.col("blk"), "TRNAMT")).alias("_no_amount"), F.lit(False).alias("_match_exempt"))

    recs = F.filter(F.split("content", r"\^"), lambda r: _has_text(F.regexp_replace(r, r"(?m)^!.*$", "")))
    qif = files.filter(F.col("format") == "qif").select("file_id", "format", F.posexplode(recs).alias("pos", "rec"))
    field = lambda code: F.regexp_extract("rec", f"(?m)^{code}(.*)$", 1)
    qd, qt, qp = F.trim(field("D")), F.trim(field("T")), field("P")
    qamt = _amount(qt)
    qif = qif.select(
        "file_id", (F.col("pos") + 1).cast("int").alias("line_no"), "format",
        F.when(_blank(qp), F.lit(None)).otherwise(qp).alias("statement_name"),
        F.when(_blank(qd), as_date(as_of)).otherwise(F.try_to_date(qd, "dd/MM/yyyy")).alias("date"),
        qamt.alias("amount"), F.lit(None).cast(MONEY).alias("amount_currency"), F.lit(None).cast("string").alias("partner_name"),
        F.lit(False).alias("_bad"), (_blank(qt) | (qamt == 0)).alias("_no_amount"), F.lit(True).alias("_match_exempt"))
    return csv.unionByName(ofx).unionByName(qif)


def resolve_statement_lines(lines: DataFrame, partners: DataFrame) -> DataFrame:
    """Match partners by exact name and set ``reject_reason``: the first of
    bad_format, missing_name, missing_amount, missing_payee (QIF),
    unknown_partner and ambiguous_partner; null when the line is accepted."""
    names = partners.filter(F.col("name").isNotNull()).groupBy(F.col("name").alias("partner_name")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("id").alias("_pid"))
    j = lines.join(names, "partner_name", "left")
    matched = F.col("partner_name").isNotNull() & ~F.col("_match_exempt")
    reason = (F.when(F.col("_bad"), "bad_format")
              .when(_blank(F.col("statement_name")), "missing_name")
              .when(F.col("_no_amount") | F.col("amount").isNull(), "missing_amount")
              .when((F.col("format") == "qif") & _blank(F.col("statement_name")), "missing_payee")
              .when(matched & F.col("_n").isNull(), "unknown_partner")
              .when(matched & (F.col("_n") > 1), "ambiguous_partner"))
    out = j.withColumn("reject_reason", reason).withColumn(
        "partner_id", F.when(matched & (F.col("_n") == 1), F.col("_pid")))
    return out.select(*LINE_COLUMNS)


def import_statements(files: DataFrame, partners: DataFrame, as_of) -> DataFrame:
    """Statement lines of all files with partner and ``reject_reason``."""
    return resolve_statement_lines(parse_statement_files(files, as_of), partners)


def bank_line_status(lines: DataFrame, files: DataFrame, journal_lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Status of each imported statement line: ``reconciled`` when its bank
    journal has a posted current line of the same date and amount on a cash
    account, ``invalid`` when it was rejected at import (it would sit on the
    suspense account), else ``valid``. A booked line reconciles one statement
    line, the first by file and line number."""
    f = files.dropDuplicates(["file_id"]).select("file_id", "journal_id")
    cash = F.broadcast(accounts.filter(F.col("account_type") == "asset_cash").select(F.col("id").alias("account_id")))
    cur = current_lines(journal_lines, ["state", "journal_id", "date", "debit", "credit", "account_id"])
    key = ["journal_id", "date", "amount"]
    booked = cur.filter(F.col("state") == "posted").join(cash, "account_id").select(
        "journal_id", "date", (F.col("debit") - F.col("credit")).cast(MONEY).alias("amount")).groupBy(*key).agg(F.count(F.lit(1)).alias("_booked"))
    turn = F.row_number().over(Window.partitionBy(*key).orderBy("file_id", "line_no"))
    out = lines.join(f, "file_id", "left").join(booked, key, "left").withColumn("_hit", turn <= F.col("_booked"))
    status = (F.when(F.col("_hit"), "reconciled").when(F.col("reject_reason").isNotNull(), "invalid").otherwise("valid"))
    return out.select("file_id", "line_no", "journal_id", "date", "amount", "partner_id", "reject_reason",
                      status.alias("status"))
