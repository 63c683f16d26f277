"""Reports on accounts: what each author does, who carries a repository and how many are active."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitpulse.functions.text import repo_full_name_from_comments_url

_LONGEST_RUN = """aggregate(array_sort(days), named_struct('last', CAST(NULL AS INT), 'run', 0L, 'longest', 0L),
    (s, d) -> named_struct('last', d, 'run', if(d = s.last + 1, s.run + 1, 1L),
                           'longest', greatest(s.longest, if(d = s.last + 1, s.run + 1, 1L))),
    s -> s.longest)"""


def _day_number(day: str) -> F.Column:
    return F.unix_date(F.col(day).cast("date"))


def account_profiles(latest: DataFrame) -> DataFrame:
    """One row per author of current commits. Columns: login, commits, repositories, first_day, last_day,
    active_days, longest_streak (days in a row), main_language (ties: the smaller name).

    Commits are first counted per author and repository, day and language, so a busy account reaches
    its one row as a few counts; only its days, no more than the calendar has, are held together."""
    fact = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.alias("value"))
    facts = F.explode(F.array(fact("repository", repo_full_name_from_comments_url(F.col("url"))),
                              fact("day", F.col("day")), fact("language", F.col("language"))))
    counted = (latest.where("login IS NOT NULL").select("login", facts.alias("fact"))
               .groupBy("login", "fact.kind", "fact.value").agg(F.count(F.lit(1)).alias("n")))
    of = lambda kind, value: F.when(F.col("kind") == kind, value)
    known_language = (F.col("kind") == "language") & F.col("value").isNotNull()
    return (counted.groupBy("login")
            .agg(F.sum(of("day", F.col("n"))).alias("commits"), F.count(of("repository", F.lit(1))).alias("repositories"),
                 F.min(of("day", F.col("value"))).alias("first_day"), F.max(of("day", F.col("value"))).alias("last_day"),
                 F.count(of("day", F.lit(1))).alias("active_days"),
                 F.collect_list(of("day", F.expr("unix_date(try_cast(value AS date))"))).alias("days"),
                 F.min(F.when(known_language, F.struct(-F.col("n"), "value"))).getField("value").alias("main_language"))
            .select("login", "commits", "repositories", "first_day", "last_day", "active_days",
                    F.expr(_LONGEST_RUN).alias("longest_streak"), "main_language"))


def repository_core_authors(latest: DataFrame) -> DataFrame:
    """How few authors made half of each repository's current commits.
    Columns: repo_full_name, commits, authors, core_authors.

    Authors with equally many commits are interchangeable, so they are counted, not ranked: a repository
    with a million authors has at most a few thousand different counts."""
    authors = (latest.where("login IS NOT NULL")
               .groupBy(repo_full_name_from_comments_url(F.col("url")).alias("repo_full_name"), "login")
               .agg(F.count(F.lit(1)).alias("each")))
    alike = authors.groupBy("repo_full_name", "each").agg(F.count(F.lit(1)).alias("n"))
    repo = Window.partitionBy("repo_full_name")
    busier = repo.orderBy(F.desc("each")).rowsBetween(Window.unboundedPreceding, -1)
    made = F.col("each") * F.col("n")
    placed = alike.select("*", F.sum(made).over(repo).alias("commits"), F.sum("n").over(repo).alias("authors"),
                          F.coalesce(F.sum(made).over(busier), F.lit(0)).alias("before"),
                          F.coalesce(F.sum("n").over(busier), F.lit(0)).alias("authors_before"))
    # The half, rounded up, is reached among the authors of exactly one row.
    missing = "((commits + 1) DIV 2 - before)"
    return (placed.where(f"{missing} > 0 AND {missing} <= each * n")
            .select("repo_full_name", "commits", "authors",
                    F.expr(f"authors_before + ({missing} + each - 1) DIV each").alias("core_authors")))


def rolling_active_authors(latest: DataFrame) -> DataFrame:
    """Different authors with a current commit in the 7 and the 28 days up to each day, for every day up to
    the latest one whose 28 days have any. Columns: day, authors_7d, authors_28d.

    An author counts from each active day until the window has passed it or the next active day takes
    over. Only these starts and ends are summed up, so no day is copied into all windows that hold it."""
    days = latest.where("login IS NOT NULL").select("login", _day_number("day").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("login").orderBy("day"))
    change = lambda day, week, month: F.struct(day.alias("day"), F.lit(week).alias("week"), F.lit(month).alias("month"))
    until = lambda width: F.least(F.col("day") + width, F.col("following"))
    changes = (days.withColumn("following", following)
               .select(F.explode(F.array(change(F.col("day"), 1, 1), change(until(7), -1, 0), change(until(28), 0, -1))).alias("c"))
               .groupBy("c.day").agg(F.sum("c.week").alias("week"), F.sum("c.month").alias("month")))
    # One row per day of the calendar at most from here on.
    calendar = Window.orderBy("day")
    total = lambda column: F.sum(column).over(calendar.rowsBetween(Window.unboundedPreceding, 0))
    spans = changes.select("day", total("week").alias("authors_7d"), total("month").alias("authors_28d"), F.lead("day").over(calendar).alias("next"))
    last = days.agg(F.max("day").alias("last"))
    return (spans.where("authors_28d > 0").join(F.broadcast(last), F.col("day") <= F.col("last"))
            .select(F.explode(F.sequence("day", F.least(F.col("next") - 1, F.col("last")))).alias("day"), "authors_7d", "authors_28d")
            .select(F.date_from_unix_date("day").cast("string").alias("day"), "authors_7d", "authors_28d"))
