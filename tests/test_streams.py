"""Streams end equal to their batch form, also after a stop, a restart and redeliveries."""

import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pennant.plans import accounts
from pennant.sources import storage
from pennant.sources.tables import SCHEMAS, read_table
from pennant.streaming import favorites as fav_stream


def _same(got, want):
    want = want.select(*got.columns)
    return got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _deliver(df, folder, key, batches):
    """Append ``df`` to ``folder`` as one file after the other, in the order of ``key``."""
    ordered = df.withColumn("batch", F.ntile(batches).over(Window.orderBy(key))).checkpoint()
    for n in range(1, batches + 1):
        ordered.where(F.col("batch") == n).drop("batch").coalesce(1).write.mode("append").parquet(folder)


def test_favorites_stream_across_restart(spark, data_root, tmp_path):
    log = read_table(spark, f"{data_root}/odd", "fav_commands")
    docs = read_table(spark, f"{data_root}/odd", "account_docs")
    source, out, checkpoint = (str(tmp_path / name) for name in ("source", "out", "checkpoint"))
    halves = log.randomSplit([0.5, 0.5], seed=3)
    for part in (halves[0], halves[1].unionByName(log.limit(50))):
        _deliver(part, source, F.rand(1), 2)
        fav_stream.start_favorites_stream(spark, docs, source, out, checkpoint, parts=4).awaitTermination()
    assert _same(fav_stream.read_snapshot(spark, out), accounts.apply_all_favorites(docs, log))


def test_a_batch_rewrites_only_the_parts_of_its_users(spark, tmp_path):
    root = str(tmp_path / "out")
    docs = spark.createDataFrame([(f"u{i}", "d", ["A"], None) for i in range(40)], SCHEMAS["account_docs"])
    clicks = lambda *rows: spark.createDataFrame([(seq, None, user, team, None, op) for seq, user, team, op in rows], SCHEMAS["fav_commands"])
    manifest = lambda: fav_stream.read_manifest(spark, root, storage.latest_batch(spark, root))["held"]
    fav_stream.process_batch(spark, docs, root, clicks((5, "u1", "B", "1"), (9, "nobody", "B", "1")), 0, parts=8)
    first = manifest()
    assert len(first["snapshot"]) == 8
    late = clicks((2, "u3", "C", "1"), (7, "u3", "A", "0"), (8, "u3", "A", "1"))
    for attempt in range(2):  # the second one repeats the batch after a failure
        fav_stream.process_batch(spark, docs, root, late, 1)
        now = manifest()
        assert sum(now["snapshot"][p] != first["snapshot"][p] for p in first["snapshot"]) == 1
        assert now["accounts"] == first["accounts"]
        got = {r.user_id: r.my_team for r in fav_stream.read_snapshot(spark, root).collect()}
        assert got == {f"u{i}": ["A"] for i in range(40)} | {"u1": ["A", "B"], "u3": ["C", "A"]}
    fav_stream.process_batch(spark, docs, root, clicks((10, "u3", "D", "2")), 2)  # no effect
    assert manifest() == now
    assert json.loads(storage.read_text(spark, f"{root}/{storage.latest_batch(spark, root)}/manifest.json"))["max_seq"] == 9
