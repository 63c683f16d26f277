"""Mix sources to target weights by hierarchical budgeting, with DataFrame expressions only.

Documents are leaves of a tree, such as domain, language and source. A token budget goes down the
tree by weight. A node takes no more than its documents can give in ``max_epochs`` passes; what it
leaves is shared by its siblings first, and only if they are full as well by its ancestors' siblings.
Each leaf then takes whole epochs and the token prefix of one more, whose order is drawn from the
seed.

No leaf is ordered as a whole: its documents are summed by ranges of their random position, and only
the range in which the prefix ends is put in order. A leaf with a third of all rows is thus spread
over all tasks.

Defined results: null path values form a node of their own; texts without words have no tokens and
are taken with the epochs they fall in; nodes without a weight have ``other_weight``, negative or null ones
0; an empty table gives an empty mix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitpulse.llm.tables import free_name, materialise, read

WORD = r"[^\x20\x09-\x0D]+"
RANGE_BITS = 12  # a leaf's documents are summed in 2**12 ranges of their position


def _path(levels: dict[str, Column]) -> Column:
    return F.array(*[F.coalesce(c.cast("string"), F.lit("")) for c in levels.values()])


def _budgets(leaves: DataFrame, weights: DataFrame, budget: int, max_epochs: int, depth: int,
             other_weight: float) -> DataFrame:
    """Budget of each leaf: path, tokens, budget. ``leaves`` has path and tokens."""
    weight = weights.select(F.col("path").alias("node"), F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"),
                            F.lit(True).alias("set"))
    wanted = F.when(F.col("set"), F.col("weight")).otherwise(other_weight)
    # Documents below a node of weight 0 are no room that its ancestors could fill.
    leaves = leaves.withColumn("usable", F.col("tokens"))
    for level in range(1, depth + 1):
        leaves = (leaves.join(weight, F.slice("path", 1, level) == F.col("node"), "left")
                  .withColumn("usable", F.when(wanted > 0, F.col("usable")).otherwise(0.0)).select("path", "tokens", "usable"))
    total = leaves.groupBy(F.slice("path", 1, 0).alias("path")).agg((F.sum("usable") * max_epochs).alias("room"))
    given = total.select("path", F.least(F.lit(float(budget)), F.col("room")).alias("given"))
    for level in range(1, depth + 1):
        nodes = (leaves.groupBy(F.slice("path", 1, level).alias("path")).agg((F.sum("usable") * max_epochs).alias("room"))
                 .join(weight, F.col("path") == F.col("node"), "left")
                 .select("path", "room", wanted.alias("weight"),
                         F.slice("path", 1, level - 1).alias("parent")))
        nodes = nodes.join(given.withColumnsRenamed({"path": "parent", "given": "share"}), "parent")
        # In order of room for each unit of weight, the first node that isn't filled sets the rate
        # for all later ones; earlier ones are full.
        order = Window.partitionBy("parent").orderBy(F.expr("try_divide(room, weight)").asc_nulls_last(), "path")
        full = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = (nodes.withColumn("full", full).withColumn("open", open_weight)
                 .withColumn("rate", F.expr("try_divide(share - full, open)")))
        rate = F.max(F.when(F.col("room") >= F.col("rate") * F.col("weight"), F.col("rate"))).over(Window.partitionBy("parent"))
        given = nodes.withColumn("rate", rate).select("path", F.when(F.col("weight") == 0, 0.0).otherwise(
            F.least("room", F.coalesce(F.col("rate") * F.col("weight"), F.col("room")))).alias("given"))
    return leaves.join(given, "path").select("path", "tokens", F.col("given").alias("budget"))


def mix_documents(docs: DataFrame, levels: dict[str, Column], weights: DataFrame, budget: int,
                  max_epochs: int = 4, seed: int = 0, other_weight: float = 1.0) -> DataFrame:
    """The rows of ``docs`` in the mix, with ``copies``: how many epochs take them.

    ``levels`` names the tree's levels from the root on, with a column for each; ``weights`` has
    ``path`` (array of values from the root on) and ``weight``; ``budget`` counts words."""
    path, key = free_name(docs, "mix_path"), F.xxhash64(F.lit(seed), "doc_id")
    sized = materialise(docs.select(_path(levels).alias("path"), key.alias("key"),
                                    F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("tokens")), "sized")
    leaves = materialise(sized.groupBy("path").agg(F.sum("tokens").cast("double").alias("tokens")), "leaves")
    plan = _budgets(leaves, weights, budget, max_epochs, len(levels), other_weight)
    epochs = F.coalesce(F.floor(F.expr("try_divide(budget, tokens)")), F.lit(0)).cast("int")
    plan = materialise(plan.withColumn("epochs", epochs).withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens")), "plan")

    # Position in the last epoch: another order for each epoch, the same for rows with one doc_id.
    position = lambda doc_key: F.xxhash64(doc_key, "epochs")
    placed = sized.join(plan.drop("tokens"), "path").select("path", "rest", position(F.col("key")).alias("position"), "tokens")
    placed = placed.withColumn("range", F.shiftright("position", 64 - RANGE_BITS))
    before = Window.partitionBy("path").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("path", "range").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
    ranges = ranges.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    last = ranges.where("before <= rest and before + tokens > rest").select("path", "range", "before")
    inside = (placed.join(last, ["path", "range"]).groupBy("path", "range", "position")
              .agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"), F.first("before").alias("before")))
    reached = F.col("before") + F.sum("tokens").over(Window.partitionBy("path", "range").orderBy("position"))
    # The document that crosses the end belongs to the prefix if half of it fits.
    crossed = F.min(F.when(F.col("reached") - F.col("tokens") / 2 > F.col("rest"), F.col("position")))
    stops = inside.withColumn("reached", reached).groupBy("path").agg(
        F.coalesce(crossed, F.max("position") + 1).alias("stop"))
    plan = materialise(plan.join(stops, "path", "left").select(F.col("path").alias(path), "epochs", "stop", "rest"), "plan")

    renamed = plan.select(path, F.struct("epochs", "stop", "rest").alias(f"{path}_plan"))
    own = lambda name: F.col(f"{path}_plan.{name}")
    last_one = (own("rest") > 0) & (F.xxhash64(key, own("epochs")) < F.coalesce(own("stop"), F.lit((1 << 63) - 1)))
    mixed = docs.withColumn(path, _path(levels)).join(renamed, path)
    copies = own("epochs") + F.when(last_one, 1).otherwise(0)
    return mixed.select(*docs.columns, copies.alias(free_name(docs, "copies"))).where(F.col(free_name(docs, "copies")) > 0)


LONG_TEXT = 5000  # characters from which a text counts as long-form
# Target shares: long-form texts, then languages within each form; sources share equally.
TARGETS = [(["long"], 0.3), (["short"], 0.7)] + [
    ([form, lang], share) for form in ("long", "short")
    for lang, share in (("en", 0.55), ("de", 0.15), ("fr", 0.15), ("es", 0.15))]


def mix_by_form_and_language(docs: DataFrame, budget_share: float = 0.5) -> DataFrame:
    """Mix documents over form (long or short), language and source to ``TARGETS``, for a budget of
    ``budget_share`` of all words."""
    form = F.when(F.length("text") >= LONG_TEXT, "long").otherwise("short")
    words = docs.agg(F.sum(F.regexp_count("text", F.lit(WORD)))).first()[0] or 0
    target = F.array(*[F.struct(F.array(*map(F.lit, path)).alias("path"), F.lit(share).alias("weight"))
                       for path, share in TARGETS])
    weights = docs.sparkSession.range(1).select(F.inline(target))
    return mix_documents(docs, {"form": form, "lang": F.col("lang"), "source": F.col("source")}, weights,
                         int(words * budget_share), other_weight=0.02)


def training_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents and epochs of a training mix with set shares of forms, languages and sources."""
    docs = read(spark, base_dir, "documents")
    return mix_by_form_and_language(docs).select("doc_id", "lang", "source", F.length("text").alias("chars"), "copies")
