"""URL filters by dated lists, with DataFrame expressions only.

A list entry is added and removed over time. Its changes become validity intervals, and each capture
is judged by the entries that were active when it was fetched, not by today's lists.

Entries of kind ``domain`` cover a host and all below it; those of kind ``url`` cover one address
without scheme, query and fragment. Defined results: an entry is active from its addition to the next
removal, end exclusive; if both fall on one moment, the removal holds; entries with a null in any
column are ignored, as are repeated changes; a capture without a readable host or time is on no list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitpulse.llm.tables import free_name

_HOST = r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
_PATH = r"(?i)^[a-z][a-z0-9+.-]*://[^/?#]*([^?#]*)"


def host_of(url: Column) -> Column:
    """Lower-case host without a final dot; empty if there is none."""
    return F.regexp_replace(F.lower(F.regexp_extract(url, _HOST, 1)), r"\.$", "")


def entry_keys(url: Column) -> Column:
    """All keys under which an entry would cover ``url``: its host, each parent domain, its address."""
    host = host_of(url)
    parents = F.transform(F.sequence(F.lit(1), F.size(F.split(host, r"\."))), lambda n: F.concat(
        F.lit("domain "), F.call_function("substring_index", host, F.lit("."), -n)))
    address = F.concat(F.lit("url "), host, F.regexp_replace(F.regexp_extract(url, _PATH, 1), "/$", ""))
    return F.when(host != "", F.array_append(parents, address)).otherwise(F.expr("cast(array() as array<string>)"))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``changes`` has list_name, kind, value, action (add or remove), changed_at; returns list_name,
    key, active_from and active_until (null: still active)."""
    host = F.lower(F.regexp_extract("value", "^[^/]*", 0))  # the path of an address keeps its case
    value = F.regexp_replace(F.concat(host, F.regexp_replace("value", "^[^/]*", "")), r"(^\.)|([./]$)", "")
    dated = (changes.where("action in ('add', 'remove')").dropna(subset=["list_name", "kind", "value", "changed_at"])
             .select("list_name", F.concat_ws(" ", "kind", value).alias("key"), "changed_at", "action")
             .groupBy("list_name", "key", "changed_at").agg(F.max("action").alias("action")))
    order = Window.partitionBy("list_name", "key").orderBy("changed_at")
    return (dated.withColumn("active_until", F.lead("changed_at").over(order)).where("action = 'add'")
            .select("list_name", "key", F.col("changed_at").alias("active_from"), "active_until"))


def listed_captures(captures: DataFrame, changes: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """``captures`` with ``listed_on``: the sorted names of lists active for the URL at fetch time.

    Equal URLs fetched at one moment are looked up once. The join is on the key, with the interval as
    a condition, and at most one interval of an entry holds a moment, so rows don't multiply; Spark
    splits the partition of a host that has many captures."""
    at, on = free_name(captures, "looked_up"), free_name(captures, "listed_on")
    asked = captures.select(F.col(url).alias("u"), F.col(fetched_at).alias("t")).dropna().distinct()
    looked_up = asked.select("u", "t", F.explode(entry_keys(F.col("u"))).alias("key"))
    active = (F.col("t") >= F.col("active_from")) & (F.col("active_until").isNull() | (F.col("t") < F.col("active_until")))
    hits = (looked_up.join(validity_intervals(changes), "key").where(active)
            .groupBy(F.struct(F.col("u"), F.col("t")).alias(at)).agg(F.array_sort(F.collect_set("list_name")).alias(on)))
    key = F.when(F.col(url).isNotNull() & F.col(fetched_at).isNotNull(),
                 F.struct(F.col(url).alias("u"), F.col(fetched_at).alias("t")))
    return (captures.withColumn(at, key).join(hits, at, "left").drop(at)
            .withColumn(on, F.coalesce(on, F.expr("cast(array() as array<string>)"))))
