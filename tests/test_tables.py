"""Publishing tables: staged, whole, and never leaving a broken or empty table behind."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakefeed.sources.tables import NothingToPublish, table_exists, table_overwrite, table_scan


def test_publish_new_then_replace(spark, scratch):
    dest = f"{scratch}/publish-table"
    first = table_overwrite(spark.range(5).toDF("n"), dest)
    assert first.n_rows == 5 and table_exists(spark, dest)
    second = table_overwrite(spark.range(2).toDF("n"), dest)
    assert second.n_rows == 2
    assert sorted(r["n"] for r in table_scan(spark, dest).collect()) == [0, 1]


def test_empty_result_is_refused_and_old_table_kept(spark, scratch):
    dest = f"{scratch}/publish-empty"
    table_overwrite(spark.range(3).toDF("n"), dest)
    with pytest.raises(NothingToPublish):
        table_overwrite(spark.range(3).toDF("n").where("n < 0"), dest)
    assert table_scan(spark, dest).count() == 3
    published = table_overwrite(spark.range(3).toDF("n").where("n < 0"), dest, require_rows=False)
    assert published.n_rows == 0 and table_scan(spark, dest).count() == 0


def test_failing_job_leaves_old_table_readable(spark, scratch):
    dest = f"{scratch}/publish-failing"
    table_overwrite(spark.range(4).toDF("n"), dest)
    # A made-up failure while the new content is computed: ANSI division by zero.
    broken = spark.range(4).toDF("n").select((F.col("n") / F.lit(0)).cast("int").alias("n"))
    with pytest.raises(Exception):
        table_overwrite(broken, dest)
    assert sorted(r["n"] for r in table_scan(spark, dest).collect()) == [0, 1, 2, 3]
    leftovers = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(scratch)
    fs = leftovers.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    assert not [s for s in fs.listStatus(leftovers) if "publish-failing.staging" in s.getPath().getName()]


def test_failed_move_leaves_old_table_in_place(spark, scratch, monkeypatch):
    from lakefeed.sources import tables

    dest = f"{scratch}/publish-move"
    table_overwrite(spark.range(4).toDF("n"), dest)
    rename = tables._rename

    def fail(spark, old, new):
        if ".staging-" in old:
            raise OSError("made-up failure after staging")
        rename(spark, old, new)

    monkeypatch.setattr(tables, "_rename", fail)
    with pytest.raises(OSError):
        table_overwrite(spark.range(9).toDF("n"), dest)
    assert table_scan(spark, dest).count() == 4


def test_tables_of_others_are_kept_when_replaced(spark, scratch):
    dest = f"{scratch}/publish-foreign"
    spark.range(3).write.parquet(dest)
    published = table_overwrite(spark.range(5), dest)
    assert table_scan(spark, dest).count() == 5 and table_scan(spark, published.replaced).count() == 3


def stop_between_moves(spark, monkeypatch, dest, replace):
    """Run ``replace`` and end it, as if the process died, once the old table has moved aside."""
    from lakefeed.sources import tables

    class Died(BaseException):
        pass

    rename = tables._rename

    def die(spark, old, new):
        if ".staging-" in old or dead:
            dead.append(old)
            raise Died
        rename(spark, old, new)

    dead: list = []
    monkeypatch.setattr(tables, "_rename", die)
    with pytest.raises(BaseException):
        replace()
    monkeypatch.setattr(tables, "_rename", rename)
    assert len(dead) == 2 and not tables._hadoop_path(spark, dest)[1].exists(tables._hadoop_path(spark, dest)[0])


def test_table_survives_a_stop_between_the_moves(spark, scratch, monkeypatch):
    dest = f"{scratch}/publish-stopped"
    table_overwrite(spark.range(4).toDF("n"), dest)
    stop_between_moves(spark, monkeypatch, dest, lambda: table_overwrite(spark.range(9).toDF("n"), dest))
    assert table_exists(spark, dest) and table_scan(spark, dest).count() == 4
    table_overwrite(table_scan(spark, dest).union(spark.range(2)), dest)
    assert table_scan(spark, dest).count() == 6


def test_stream_table_survives_a_stop_between_the_moves(spark, scratch, monkeypatch):
    from lakefeed.streaming import details as streams

    dest = f"{scratch}/latest-stopped"
    rows = "id int, response_id long, received_at timestamp, req_key string, name string"
    first = spark.sql("select id, id response_id, timestamp'2026-01-01' received_at, 'k' req_key, 'n' name from range(5)").selectExpr("cast(id as int) id", "response_id", "received_at", "req_key", "name")
    table_overwrite(first, dest)
    update = spark.createDataFrame([(9, 9, None, "k", "n")], rows)

    def upsert():
        table_overwrite(streams.upsert_latest(table_scan(spark, dest), update), dest)

    stop_between_moves(spark, monkeypatch, dest, upsert)
    upsert()
    assert sorted(r.id for r in table_scan(spark, dest).collect()) == [0, 1, 2, 3, 4, 9]
