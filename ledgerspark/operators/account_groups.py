"""Account groups of any depth, as an accountant draws them up: a tree of
groups with code prefixes, which the accounts of all companies fall into."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import money
from .ledger import trial_balance_all

AMOUNTS = ["opening", "debit", "credit", "closing"]


def group_paths(groups: Sequence[tuple]) -> dict[int, list[int]]:
    """The groups from the top down to each group of (group_id, parent_id,
    name, code_prefix). A cycle or an unknown parent is an error."""
    parents = {g[0]: g[1] for g in groups}
    paths = {}
    for group in parents:
        path, at = [], group
        while at is not None:
            if at in path:
                raise ValueError(f"Account group {group} is below itself")
            if at not in parents:
                raise ValueError(f"Account group {path[-1]} has an unknown parent {at}")
            path.append(at)
            at = parents[at]
        paths[group] = path[::-1]
    return paths


def group_table(spark: SparkSession, groups: Sequence[tuple]) -> DataFrame:
    """``group_id``, ``code_prefix``, ``level``, ``name_path``, ``code_path``
    and ``above`` (the group and all those above it) of every group."""
    names, codes = ({g[0]: g[i] or "" for g in groups} for i in (2, 3))
    prefixes = {g[0]: g[3] for g in groups}
    rows = [(g, prefixes[g], len(path) - 1, "/".join(names[x] for x in path), "/".join(codes[x] for x in path), path)
            for g, path in group_paths(groups).items()]
    return spark.createDataFrame(rows, "group_id long, code_prefix string, level int, name_path string, code_path string, above array<long>")


def account_group_tree(journal_lines, accounts, groups: Sequence[tuple], date_from, date_to, fy_start) -> DataFrame:
    """Trial balance of accounts and groups, each with its level and paths. An
    account belongs to the group with the longest prefix that its code starts
    with, of equal ones the lowest; a group adds up all accounts below it."""
    table = F.broadcast(group_table(journal_lines.sparkSession, groups))
    tb = trial_balance_all(journal_lines, accounts, date_from, date_to, fy_start).select("company_id", "account_id", "code", *AMOUNTS)
    prefixes = F.transform(F.sequence(F.lit(0), F.length("code")), lambda n: F.substring("code", F.lit(1), n))
    fits = (tb.select("account_id", F.explode(prefixes).alias("code_prefix")).join(table.select("code_prefix", "group_id"), "code_prefix")
            .groupBy("account_id").agg(F.max_by("group_id", F.struct(F.length("code_prefix"), -F.col("group_id"))).alias("group_id")))
    placed = tb.join(fits, "account_id", "left").join(table.drop("code_prefix"), "group_id", "left")
    own = placed.select("company_id", "group_id", "account_id", F.coalesce(F.col("level") + 1, F.lit(0)).alias("level"), "name_path", "code_path", *AMOUNTS)
    sums = (placed.select("company_id", F.explode("above").alias("group_id"), *AMOUNTS)
            .groupBy("company_id", "group_id").agg(*[money(F.sum(c)).alias(c) for c in AMOUNTS]))
    whole = sums.join(table, "group_id").select(
        "company_id", "group_id", F.lit(None).cast("long").alias("account_id"), "level", "name_path", "code_path", *AMOUNTS)
    return whole.unionByName(own).filter(" or ".join(f"{c} != 0" for c in AMOUNTS))
