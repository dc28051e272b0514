"""Small shared pieces of the report jobs."""

from __future__ import annotations

import hashlib
import importlib.resources
import string
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table
from .params import sql_params


class Tables:
    """Lazy access to the tables of one folder: ``t.journal_lines``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark, self._base = spark, base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self._spark, self._base, name)


def check_sql(name: str) -> str | None:
    """The plain-SQL version of report ``name`` with default parameters
    filled in, or None when the report has none."""
    res = importlib.resources.files(__package__).joinpath(f"{name}.sql")
    if not res.is_file():
        return None
    return string.Template(res.read_text()).substitute(sql_params())


def output_root(spark: SparkSession) -> str:
    """Where report jobs write their tables: ``ledgerspark.output.dir`` if
    set, else the session's warehouse folder (a shared location on a
    cluster)."""
    root = spark.conf.get("ledgerspark.output.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def lasting_dir(spark: SparkSession, base_dir: str, table: str) -> str:
    """The folder that every run over the tables in ``base_dir`` adds to, for
    jobs that go on from what earlier runs left."""
    return f"{output_root(spark)}/{table}/kept-{hashlib.sha256(base_dir.rstrip('/').encode()).hexdigest()[:16]}"


def new_run_dir(spark: SparkSession, table: str) -> str:
    """A fresh folder for one run's output of ``table``; runs never
    overwrite each other, so no job deletes an earlier result."""
    return f"{output_root(spark)}/{table}/run-{uuid.uuid4().hex}"
