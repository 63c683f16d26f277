"""Families of repositories that share commits, as forks do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitpulse.functions.text import repo_full_name_from_comments_url
from commitpulse.session import shared_dir


def _to_smallest(links: DataFrame, upper: bool) -> DataFrame:
    """Every name's links moved to the smallest name it is linked with: those to larger names if
    ``upper``, else those to smaller ones, with the name itself."""
    if upper:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = links.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
    near = links.join(smallest, "a")
    moved = (near.where("b > a") if upper else near.where("b <> least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (moved if upper else moved.unionByName(smallest.select("a", F.col("least").alias("b")))).distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``links`` has two text columns, ``a`` and the smaller ``b``. Returns (a, b) with the smallest name
    that each linked name reaches; names that are the smallest themselves have no row.

    Links to larger and to smaller names move in turn to the smallest neighbour, until nothing changes.
    That takes few turns even for long chains, and every turn is a join and an aggregation over the links."""
    shared_dir(links.sparkSession)
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    links = links.distinct().checkpoint()
    before, after = None, state(links)
    while before != after:
        links = _to_smallest(_to_smallest(links, True), False).checkpoint()
        before, after = after, state(links)
    return links


def fork_families(archive: DataFrame) -> DataFrame:
    """Repositories grouped by the commits (``sha``) that they share, directly or through others.
    Columns: repo_full_name, family (its smallest repository), family_repositories, commits,
    family_commits (each commit once, however many forks hold it).

    Each commit links its repositories with the smallest of them, so one that a thousand forks hold
    gives a thousand links, not a million pairs. It also counts there, once for its family."""
    held = archive.select("sha", repo_full_name_from_comments_url(F.col("comments_url")).alias("repo_full_name")).distinct()
    first = held.groupBy("sha").agg(F.min("repo_full_name").alias("first"), F.count("*").alias("holders"))
    links = (held.join(first.where("holders > 1"), "sha").where("repo_full_name <> first")
             .select(F.col("repo_full_name").alias("a"), F.col("first").alias("b")))
    families = smallest_reachable(links).select(F.col("a").alias("repo_full_name"), F.col("b").alias("family"))
    counted = (held.groupBy("repo_full_name").agg(F.count("*").alias("commits"))
               .join(first.groupBy(F.col("first").alias("repo_full_name")).agg(F.count("*").alias("counted_here")), "repo_full_name", "left")
               .join(families, "repo_full_name", "left").withColumn("family", F.coalesce("family", "repo_full_name")))
    totals = counted.groupBy("family").agg(F.count("*").alias("family_repositories"), F.sum("counted_here").alias("family_commits"))
    return counted.join(totals, "family").select("repo_full_name", "family", "family_repositories", "commits", "family_commits")
