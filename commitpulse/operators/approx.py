"""Approximate metrics with fixed memory per group, for very large logs.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``) of a fixed
  size, set so the relative standard error is far below the accepted error;
  partial sketches merge across partitions, so the result does not depend on
  partitioning. The sketch is an object buffer, so unlike a wide HyperLogLog++
  register row it costs nothing to code-generate.
* The top committers use a frequent-items sketch (``approx_top_k``) that tracks
  a bounded number of logins per partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch sizes as log2 of the register count. The standard error is about
# 1.04 / sqrt(2^lgk): 0.41% at 16 (totals, 2% accepted) and 0.57% at 15 (per
# day, 3% accepted), both under a fifth of the accepted error.
TOTAL_LGK = 16
DAILY_LGK = 15
# Logins tracked by the frequent-items sketch. Its count error is at most
# about 3.5 / TRACKED of all rows, well inside 0.001 of them.
TRACKED_LOGINS = 8192


def distinct_estimate(column: str, lgk: int) -> F.Column:
    """Estimated distinct non-NULL values of ``column``; 0 for no values. The
    sketch ignores empty strings, so they are counted beside it."""
    has_empty = F.coalesce(F.max((F.col(column) == "").cast("int")), F.lit(0))
    return (F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lgk)),
                       F.lit(0)) + has_empty).cast("bigint")


def total_commits_approx(decoded: DataFrame) -> DataFrame:
    """Estimated number of distinct URLs. Column: total_commits."""
    return decoded.agg(distinct_estimate("url", TOTAL_LGK).alias("total_commits"))


def total_committers_approx(decoded: DataFrame) -> DataFrame:
    """Estimated number of distinct committer logins, a NULL login counted
    once (exactly). Column: total_committers."""
    has_null = F.max(F.when(F.col("committer_login").isNull(), 1).otherwise(0))
    estimate = distinct_estimate("committer_login", TOTAL_LGK) + F.coalesce(has_null, F.lit(0))
    return decoded.agg(estimate.cast("bigint").alias("total_committers"))


def daily_authors_approx(changelog: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL authors per day over every version.
    Columns: day, authors."""
    return changelog.groupBy("day").agg(distinct_estimate("login", DAILY_LGK).alias("authors"))


def top_committers_approx(first: DataFrame, k: int = 5,
                          tracked: int = TRACKED_LOGINS) -> DataFrame:
    """Approximate top ``k`` committers by first-seen commits from a bounded
    frequent-items sketch. Columns: rank, login, commits."""
    sketch = first.agg(F.expr(f"approx_top_k(committer_login, {int(k)}, {int(tracked)})")
                       .alias("items"))
    return sketch.select(F.posexplode("items").alias("pos", "item")).select(
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("item.item").alias("login"),
        F.col("item.count").cast("bigint").alias("commits"))
