"""Top committers and the keyed report lines the metric jobs publish.

Report formats (one line per metric key):

* ``total-commits``   -> ``total_commits: 8``
* ``committers``      -> ``total_committers: 7``
* ``"Go"`` / ``null`` -> ``"Go": 2`` / ``null: 1``
* ``top5-committers`` -> ``top5_committers: "ann" (2), "bot" (2), "cy" (1)``
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitpulse.functions.text import json_quote_or_null

TOP_K = 5

# Output logs (topics) and keys of the committer metric jobs.
TOPIC_TOTAL_COMMITS = "out-total-commits"
TOPIC_COMMITTERS = "out-committers-count"
TOPIC_LANGUAGES = "out-languages-count"
TOPIC_TOP5 = "out-top5-committers"
KEY_TOTAL_COMMITS = "total-commits"
KEY_COMMITTERS = "committers"
KEY_TOP5 = "top5-committers"


def ranking_order() -> list:
    """Most commits first; ties by login in code-point order, NULL last."""
    return [F.desc("commits"), F.asc_nulls_last("login")]


def number_ranking(top: DataFrame) -> DataFrame:
    """Rank numbers for an already limited ranking (at most ``k`` rows): the
    rows are sorted inside one small array, so no window moves data."""
    key = F.struct((-F.col("commits")).alias("c"), F.col("login").isNull().alias("n"),
                   F.col("login").alias("l"), F.col("commits").alias("commits"))
    ranked = top.agg(F.array_sort(F.collect_list(key)).alias("ranked"))
    return ranked.select(F.posexplode("ranked").alias("pos", "e")).select(
        (F.col("pos") + 1).cast("int").alias("rank"), F.col("e.l").alias("login"),
        F.col("e.commits").alias("commits"))


def top_committers(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` logins with the most commits. Columns: rank, login, commits.

    ``orderBy().limit()`` plans as a per-partition top-k merged once
    (TakeOrderedAndProject), so only ``k`` rows per task leave the map side;
    ranks are numbered over those ``k`` rows only."""
    return number_ranking(counts.select("login", "commits").orderBy(*ranking_order()).limit(k))


def top_committers_report(top: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The ranking as one keyed line, none when the ranking is empty; with
    ``by``, one line per group of rankings (each at most ``k`` rows).
    Columns: (by...), key, value."""
    by = by or []
    entry = F.concat(json_quote_or_null(F.col("login")), F.lit(" ("),
                     F.col("commits").cast("string"), F.lit(")"))
    folded = top.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct("rank", entry.alias("entry")))).alias("entries"))
    return (folded.where(F.size("entries") > 0)
            .select(*by, F.lit(KEY_TOP5).alias("key"),
                    F.concat(F.lit("top5_committers: "),
                             F.array_join(F.transform("entries", lambda e: e["entry"]), ", "))
                    .alias("value")))


def language_report_lines(by_first_language: DataFrame) -> DataFrame:
    """One ``"<language>": n`` line per language group. Columns: key, value."""
    key = json_quote_or_null(F.col("language"))
    return by_first_language.select(
        key.alias("key"),
        F.concat(key, F.lit(": "), F.col("commits").cast("string")).alias("value"))


def total_commits_line(total: DataFrame) -> DataFrame:
    return total.select(F.lit(KEY_TOTAL_COMMITS).alias("key"),
                        F.concat(F.lit("total_commits: "),
                                 F.col("total_commits").cast("string")).alias("value"))


def total_committers_line(total: DataFrame) -> DataFrame:
    return total.select(F.lit(KEY_COMMITTERS).alias("key"),
                        F.concat(F.lit("total_committers: "),
                                 F.col("total_committers").cast("string")).alias("value"))


def metric_report_lines(total_commits: DataFrame, total_committers: DataFrame,
                        by_first_language: DataFrame) -> DataFrame:
    """Keyed report lines of the three counting jobs, with their output log.
    Columns: topic, key, value."""
    def tagged(df: DataFrame, topic: str) -> DataFrame:
        return df.select(F.lit(topic).alias("topic"), "key", "value")

    return (tagged(total_commits_line(total_commits), TOPIC_TOTAL_COMMITS)
            .unionByName(tagged(total_committers_line(total_committers), TOPIC_COMMITTERS))
            .unionByName(tagged(language_report_lines(by_first_language), TOPIC_LANGUAGES)))
