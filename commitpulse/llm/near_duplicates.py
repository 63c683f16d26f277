"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles. Each set gets a sketch of minwise tokens; a tree then
branches the documents recursively: a node picks, from its own path, which tokens to look at, and
every document moves to the child named by its token there. The number of tokens looked at is
1 / threshold on average, which keeps a pair at the threshold together in one child on average while
unrelated documents part. Nodes with few documents are compared exhaustively, larger ones branch
on, and independent trees repeat the search until a pair at the threshold is missed with a chance
below ``miss``.

A large node in which most documents resemble one of them is dense: branching on would not part it.
Its members aren't paired but count as one cluster, as do the documents of pairs whose sketches agree.
The documents of a cluster are then compared on their full sets in blocks of a bounded size.

Defined results: equal sets are one class whatever their number; a document without words is alone;
rows that share a ``doc_id`` are versions of one document; a null ``doc_id`` is linked with nothing."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitpulse.llm.components import connected_components
from commitpulse.llm.tables import materialise, read, temporary_tables
from commitpulse.llm.words import Words, mix, shingles, split_words, text_chunks

TOKENS = 128          # minwise tokens in a sketch
SMALL_NODE = 24       # nodes of up to this many documents are compared exhaustively
FIRST_LEVELS = 4      # levels branched before node sizes are counted
NEXT_LEVELS = 3       # further levels for what is left of large nodes, each time
BLOCK_ROWS = 512      # documents compared with a block of a large cluster at once
BLOCK_TOKENS = 1 << 18  # shingles in a block of a cluster
_RNG = np.random.default_rng(7)
_FACTORS = _RNG.integers(0, 1 << 31, TOKENS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RNG.integers(0, 1 << 32, TOKENS, dtype=np.uint32)


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Each text's sorted set of shingle hashes; a text with fewer words has one, the whole of it."""
    grams, whole = shingles(words, size)
    for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if b - a >= size:
            yield np.unique(grams[a:b][whole[a:b]])
        elif b > a:
            k = np.arange(1, b - a + 1, dtype=np.uint64)
            yield mix(np.array([(mix(words.hash[a:b] + k) * k).sum() ^ np.uint64(b - a)], dtype=np.uint64))
        else:
            yield np.empty(0, dtype=np.uint64)


def sketch(tokens: np.ndarray) -> np.ndarray:
    """The low half of the smallest of each of ``TOKENS`` permutations of a non-empty set."""
    low = np.full(TOKENS, 0xFFFFFFFF, dtype=np.uint32)
    x = (tokens >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(x), 2048):
        values = x[i:i + 2048, None] * _FACTORS + _SHIFTS
        values ^= values >> np.uint32(15)
        values *= np.uint32(0x2C1B3C6D)
        np.minimum(low, values.min(axis=0), out=low)
    return (low ^ (low >> np.uint32(16))).astype(np.uint16)


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, set_a and set_b (128 bits that name the set), sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches, "text"):
            n, a, b, sketches = [], [], [], []
            for s in shingle_sets(split_words(texts), size):
                n.append(len(s))
                a.append(int(s.sum(dtype=np.uint64)))
                b.append(int(mix(s ^ np.uint64(0x5BF03635)).sum(dtype=np.uint64)))
                sketches.append(sketch(s).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(n, pa.int64()), pa.array(np.array(a, np.uint64).view(np.int64)),
                 pa.array(np.array(b, np.uint64).view(np.int64)), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, sketch binary")


def tree_count(threshold: float, levels: int, miss: float) -> int:
    """Trees needed so that all of them part a pair at the threshold with a chance below ``miss``."""
    together, more = 1.0, 1 / threshold - math.floor(1 / threshold)
    for _ in range(levels):
        one = threshold * together
        sure = (1 - one) ** math.floor(1 / threshold)
        together = 1 - (1 - more) * sure - more * sure * (1 - one)
    return math.ceil(math.log(miss) / math.log(1 - together))


def _branch(rows: DataFrame, threshold: float, levels: int, trees: range | None) -> DataFrame:
    """Move rows (doc, sketch and, below the root, node) ``levels`` down; returns node, doc and the
    document's mark, one bit of each token of its sketch (x and y)."""
    fewest, more = math.floor(1 / threshold), 1 / threshold - math.floor(1 / threshold)

    def down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 4096):
                batch = whole.slice(i, 4096)
                tokens = _tokens(batch.column("sketch"))
                docs = batch.column("doc").to_numpy()
                if trees is None:
                    at, node = np.arange(len(docs)), batch.column("node").to_numpy().view(np.uint64)
                else:
                    at = np.tile(np.arange(len(docs)), len(trees))
                    node = mix(np.repeat(np.array(trees, dtype=np.uint64) + np.uint64(1), len(docs)))
                for _ in range(levels):
                    children = []
                    for k in range(fewest + 1):
                        draw = mix(node + np.uint64(977 * (k + 1)))
                        goes = slice(None) if k < fewest else (draw >> np.uint64(11)) < np.uint64(int(more * 2**53))
                        pick = (draw[goes] % np.uint64(TOKENS)).astype(np.int64)
                        token = tokens[at[goes], pick].astype(np.uint64)
                        children.append((at[goes], mix(mix(draw[goes]) ^ (token + np.uint64(1)))))
                    at, node = (np.concatenate(x) for x in zip(*children, strict=True))
                marks = np.packbits((tokens & 1).astype(bool), axis=1).view(np.int64)[at]
                yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), pa.array(docs[at]),
                                                  pa.array(marks[:, 0]), pa.array(marks[:, 1])], ["node", "doc", "x", "y"])

    return rows.mapInArrow(down, "node long, doc long, x long, y long").where("doc is not null")


def _least_equal(threshold: float) -> float:
    """Equal sketch tokens that a pair at the threshold has but for five standard deviations."""
    return TOKENS * threshold - 5 * math.sqrt(TOKENS * threshold * (1 - threshold))


def _most_unequal_bits(threshold: float) -> float:
    """Unequal mark bits that a pair at the threshold has but for five standard deviations; unequal
    tokens have equal bits half of the time."""
    chance = (1 - threshold) / 2
    return TOKENS * chance + 5 * math.sqrt(TOKENS * chance * (1 - chance))


def _tokens(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, TOKENS)


def _agreeing(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` (a, b) whose sketches agree well enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            equal = (_tokens(batch.column("x")) == _tokens(batch.column("y"))).sum(axis=1)
            yield batch.select(["a", "b"]).filter(pa.array(equal >= _least_equal(threshold)))

    side = lambda end, name: sketches.select(F.col("doc").alias(end), F.col("sketch").alias(name))
    return (pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").select("a", "b", "x", "y")
            .mapInArrow(compare, "a long, b long"))


def _search_nodes(rows: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Of the nodes ``rows`` (as from ``_branch``): pairs (a, b, sure), those that aren't ``sure`` to be
    compared by sketch, and the rows (node, doc) of nodes to branch further.

    Small nodes give their pairs whose marks agree. A large node draws one document; if half of the
    others agree with it, the node is dense and gives a pair of that one with each, else it branches on.
    Most nodes hold one document, so the sizes of the others are written first: while they are few,
    Spark sends them to the rows instead of shuffling all rows."""
    with temporary_tables(rows.sparkSession):
        sizes = materialise(rows.groupBy("node").agg(F.count("*").alias("n")).where("n > 1"), "node-sizes")
        sized = materialise(rows.join(sizes, "node"), "nodes")
        unequal = lambda p, q: F.expr(f"bit_count({p}.x ^ {q}.x) + bit_count({p}.y ^ {q}.y)")
        members = sized.where(F.col("n") <= SMALL_NODE).groupBy("node").agg(F.collect_set(F.struct("doc", "x", "y")).alias("docs"))
        pairs = (members.select("docs", F.explode("docs").alias("p"))
                 .select("p", F.explode(F.expr("filter(docs, d -> d.doc > p.doc)")).alias("q"))
                 .where(unequal("p", "q") <= _most_unequal_bits(threshold))
                 .select(F.col("p.doc").alias("a"), F.col("q.doc").alias("b"), F.lit(False).alias("sure")))

        large = sized.where(F.col("n") > SMALL_NODE).select("node", F.struct("doc", "x", "y").alias("p"))
        drawn = F.min(F.struct(F.xxhash64("node", "p.doc").alias("draw"), "p")).getField("p")
        heads = large.groupBy("node").agg(drawn.alias("q"))
        agree = unequal("p", "q") <= (TOKENS - _least_equal(threshold)) / 2
        dense = (large.join(heads, "node").groupBy("node").agg(F.avg(agree.cast("int")).alias("share"), F.first("q.doc").alias("head"))
                 .where("share >= 0.5").select("node", "head"))
        large = materialise(large.select("node", F.col("p.doc").alias("doc")).join(dense, "node", "left"), "large-nodes", keep=True)
        linked = large.where("head is not null").select(F.col("head").alias("a"), F.col("doc").alias("b"), F.lit(True).alias("sure"))
        found = materialise(pairs.unionByName(linked).distinct(), "pairs", keep=True)
    return found, large.where("head is null").select("node", "doc")


def _candidates(sketches: DataFrame, threshold: float, miss: float) -> DataFrame:
    """Candidate pairs (a, b) of all trees.

    The deeper a tree branches, the likelier it parts a pair. Documents of nodes that branch beyond the
    first levels are therefore searched again by as many further trees as the depth reached asks for, and
    by some more, so that a slightly deeper node among these trees needs no further search."""
    found, docs, trees, levels = [], sketches, 0, FIRST_LEVELS
    while (wanted := tree_count(threshold, levels, miss)) > trees:
        depth, deep = FIRST_LEVELS, None
        rows = _branch(docs, threshold, FIRST_LEVELS, range(trees, wanted))
        while True:
            pairs, large = _search_nodes(rows, threshold)
            found.append(pairs)
            if large.isEmpty():
                break
            deep = deep or large
            depth += NEXT_LEVELS
            rows = _branch(large.join(sketches, "doc"), threshold, NEXT_LEVELS, None)
        if deep is None:
            break
        docs = materialise(sketches.join(deep.select("doc").distinct(), "doc", "left_semi"), "sketches")
        trees, levels = wanted, levels if depth <= levels else depth + NEXT_LEVELS
    pairs = reduce(DataFrame.unionByName, found)
    near = materialise(pairs.where("not sure").select("a", "b").distinct(), "pairs")
    return pairs.where("sure").select("a", "b").unionByName(_agreeing(near, sketches, threshold))


def _full_sets(docs: DataFrame, clusters: DataFrame, size: int) -> DataFrame:
    """cluster, doc, n and tokens (the full set) of the documents in ``clusters`` (doc, cluster)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches, "text"):
            sets = [s.view(np.int64) for s in shingle_sets(split_words(texts), size)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("cluster"), rows.column("doc"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(sets, pa.list_(pa.int64()))], ["cluster", "doc", "n", "tokens"])

    wanted = docs.select(F.col("doc_id").alias("doc"), "text").join(clusters, "doc").select("cluster", "doc", "text")
    return wanted.mapInArrow(run, "cluster long, doc long, n long, tokens array<long>")


def _links_in_blocks(rows: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join what is similar in each block of ``rows`` (cluster, i, j, doc, tokens, probe).
    Rows with ``probe`` are compared with all rows of their block."""
    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by("doc").combine_chunks()
        docs, lists = block["doc"].to_numpy(), block["tokens"].combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        tokens, starts = lists.flatten().to_numpy(), np.cumsum(sizes) - sizes
        order = np.argsort(tokens, kind="stable")
        owner = np.repeat(np.arange(len(sizes)), sizes)[order]
        _, token, count = np.unique(tokens, return_inverse=True, return_counts=True)
        first = np.cumsum(count) - count
        root = np.arange(len(docs))
        for i in np.flatnonzero(block["probe"].to_numpy(zero_copy_only=False)):
            mine = token[starts[i]:starts[i] + sizes[i]]
            n = count[mine]
            at = np.repeat(first[mine] - np.cumsum(n) + n, n) + np.arange(n.sum())
            common = np.bincount(owner[at], minlength=len(docs))
            joined = np.unique(root[100 * common >= percent * (sizes[i] + sizes - common)])
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
        moved = root != np.arange(len(docs))
        return pa.table({"a": docs[moved], "b": docs[root[moved]]})

    return (rows.select("cluster", "i", "j", "doc", "tokens", "probe").groupBy("cluster", "i", "j")
            .applyInArrow(compare, "a long, b long"))


def _linked_components(sets: DataFrame, percent: int) -> DataFrame:
    """Components (node, component) over all links within the clusters of ``sets``.

    Each document is compared with its own block and the first one of its cluster. In clusters of several
    blocks that joins most documents; the others are then compared with the remaining blocks."""
    blocks = (sets.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK_TOKENS).cast("int").alias("blocks"))
              .where("blocks > 1"))
    blocks = materialise(blocks, "blocks")
    dealt = (sets.join(blocks, "cluster", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")))
    near = F.when(F.col("own") == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("own"))
    rows = dealt.withColumn("i", F.explode(near)).withColumn("j", F.lit(0)).withColumn("probe", F.expr("i = own"))
    links = materialise(_links_in_blocks(rows, percent), "links")
    label = connected_components(links)
    if blocks.isEmpty():
        return label

    wide = dealt.where("blocks > 1")
    placed = (wide.select("cluster", "doc").join(label.withColumnRenamed("node", "doc"), "doc", "left")
              .select("cluster", "doc", F.coalesce("component", "doc").alias("component")))
    main = (placed.groupBy("cluster", "component").agg(F.count("*").alias("n")).groupBy("cluster")
            .agg(F.max_by("component", F.struct("n", "component")).alias("main")))
    outside = materialise(placed.join(main, "cluster").where("component <> main").select("cluster", "doc").distinct(), "outside")
    parts = outside.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))
    probes = (wide.join(outside, ["cluster", "doc"], "left_semi").join(parts, "cluster")
              .withColumn("i", F.pmod(F.xxhash64("doc", F.lit(1)), F.col("parts")).cast("int"))
              .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("j <> own and j > 0"))
    others = (wide.where("own > 0").join(parts, "cluster")
              .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("j", F.col("own")))
    # The first block's own outsiders have met every block already, as all documents are compared with it.
    rows = probes.where("own > 0").withColumn("probe", F.lit(True)).unionByName(others.withColumn("probe", F.lit(False)))
    more = materialise(_links_in_blocks(rows, percent), "links")
    return label if more.isEmpty() else connected_components(links.unionByName(more))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                          miss: float = 1e-6) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles``, ``component_id``
    (smallest ``doc_id`` reachable over links of at least ``percent`` similarity) and ``kept``."""
    threshold = percent / 100
    sketched = materialise(_sketches(docs, shingle_words), "sketches")
    classes = materialise(sketched.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
                          .agg(F.min(F.struct("doc_id", "sketch")).alias("first"))
                          .select("set_a", "set_b", F.col("first.doc_id").alias("doc"), "first.sketch"), "sets")
    sketches = classes.select("doc", "sketch")

    clusters = connected_components(_candidates(sketches, threshold, miss))
    clusters = clusters.unionByName(clusters.select(F.col("component").alias("node"), "component").distinct())
    sets = materialise(_full_sets(docs, clusters.toDF("doc", "cluster"), shingle_words), "shingle-sets")
    label = _linked_components(sets, percent)

    classes = (classes.select("set_a", "set_b", "doc").join(label.withColumnRenamed("node", "doc"), "doc", "left")
               .select("set_a", "set_b", F.coalesce("component", "doc").alias("component_id")))
    return (sketched.select("doc_id", "n_shingles", "set_a", "set_b")
            .join(classes, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id. Of rows
    that share that ``doc_id`` one stays; rows without a ``doc_id`` all stay."""
    with temporary_tables(docs.sparkSession):
        groups = near_duplicate_groups(docs, shingle_words, percent).where("doc_id is not null")
        groups = materialise(groups.groupBy("doc_id").agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows")),
                             "groups", keep=True)
    single = docs.join(groups.where("not kept or rows > 1").select("doc_id"), "doc_id", "left_anti")
    repeated = docs.join(groups.where("kept and rows > 1").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.select(*docs.columns).unionByName(repeated.select(*docs.columns))


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of every document by two-word shingles, to train on one copy of each text."""
    with temporary_tables(spark):
        return materialise(near_duplicate_groups(read(spark, base_dir, "documents"), shingle_words=2), "classes", keep=True)
