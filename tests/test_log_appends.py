"""Several producers appending to one keyed log."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from commitpulse.sources import keyed_log as KL
from commitpulse.sources import log_ranges as LR
from tests.helpers import golden_log


def records(spark, name: str, n: int):
    return spark.range(n).select(F.concat(F.lit(name), F.col("id") % 7).alias("key"), F.col("id").cast("string").alias("value"),
                                 F.col("id").alias("place"))


def test_appends_at_once_get_distinct_dense_seqs_in_order(spark, workdir):
    log = f"{workdir}/log"
    sizes = {"a": 40, "b": 25, "c": 1, "d": 0, "e": 33, "f": 90}
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda x: KL.append_keyed_log(spark, log, records(spark, *x), ["place"]).count(), sizes.items()))
    rows = KL.read_log(spark, log).orderBy("seq").collect()
    assert [r.seq for r in rows] == list(range(sum(sizes.values())))
    for name, n in sizes.items():
        assert [int(r.value) for r in rows if r.key.startswith(name)] == list(range(n))
    assert len({(r.key, r.log_partition) for r in rows}) == len({r.key for r in rows})


def test_records_of_other_producers_keep_their_end_and_partitions(spark, workdir):
    log = f"{workdir}/log"
    golden_log(spark).withColumn("log_partition", F.lit(99)).write.parquet(f"{log}/segment=0")
    for run in range(2):
        new = spark.createDataFrame([("u1", "x", 0), ("new", None, 1), (None, "y", 2)], "key string, value string, place int")
        rows = KL.append_keyed_log(spark, log, new, ["place"]).orderBy("seq").collect()
        assert [(r.seq, r.key, r.value) for r in rows] == [(12 + 3 * run + i, k, v) for i, (k, v) in enumerate([("u1", "x"), ("new", None), (None, "y")])]
        assert rows[0].log_partition == 99 and rows[1].log_partition < 16
    assert KL.read_log(spark, log).count() == 18


def test_a_scan_waits_for_reserved_seqs(spark, workdir):
    """A producer reserves seqs and another one finishes first: the next scan starts with the slow one's records."""
    log, positions = f"{workdir}/log", f"{workdir}/positions"
    KL.append_keyed_log(spark, log, records(spark, "a", 5), ["place"])
    slow = LR.reserve(spark, log, 2, "slow", lambda: None)
    KL.append_keyed_log(spark, log, records(spark, "b", 5), ["place"])
    first = KL.scan_keyed_log(spark, log, positions)
    assert first.agg(F.max("seq")).first()[0] == 4
    KL.save_positions(spark, first, positions)
    late = spark.createDataFrame([(slow.seq + i, 0, f"s{i}", "v", None) for i in range(2)], KL.LOG_SCHEMA)
    late.write.parquet(f"{log}/segment=slow")
    assert sorted(r.seq for r in KL.scan_keyed_log(spark, log, positions).collect()) == list(range(5, 12))
