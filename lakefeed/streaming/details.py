"""Streaming jobs over landed detail responses, as they arrive.

Each job reads the landed responses with their declared schema as a file stream, keeps its progress
and state in a checkpoint, and writes a table. After a restart the checkpoint replays exactly the
files not yet committed, so no response is lost or counted twice.

Late rows count like any other: there is no watermark, because a watermark would drop responses that
land after it. State is therefore kept for every distinct ``response_id`` seen (deduplication) and for
every window or id (aggregation); configure a RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) so that state lives on executor disk, not heap.
Classification runs before deduplication, so only small columns reach the stateful shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefeed.functions.jsonfacts import from_json_last
from lakefeed.functions.outcomes import member_kind, with_detail_outcome
from lakefeed.functions.schemas import DETAIL_RESPONSES_DDL
from lakefeed.operators.responses import LATEST, order_key
from lakefeed.sources.tables import table_exists, table_overwrite, table_scan


def read_detail_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed detail responses as a stream. ``path`` is a folder, or a glob of files and folders.
    New files are picked up as they land."""
    reader = spark.readStream.schema(DETAIL_RESPONSES_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(writer, checkpoint: str) -> None:
    """Run a query until no input is left. The session's shuffle partitions at its first run fix the
    partitions of its state."""
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def outcome_counts(stream: DataFrame) -> DataFrame:
    """Distinct responses per UTC hour of ``received_at`` and outcome (streaming aggregation)."""
    classified = (
        with_detail_outcome(stream.select("response_id", "req_key", "received_at", "status", "body"))
        .select("response_id", "received_at", "outcome")
        .dropDuplicates(["response_id"])
    )
    return (
        classified.groupBy(F.window("received_at", "1 hour").alias("w"), "outcome")
        .agg(F.count(F.lit(1)).alias("n_responses"))
        .select(F.col("w.start").alias("window_start"), "outcome", "n_responses")
    )


def stream_outcome_counts(stream: DataFrame, table: str, checkpoint: str, fmt: str = "parquet") -> DataFrame:
    """Keep the counts table current: every micro-batch replaces it with the complete counts."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        table_overwrite(batch, table, fmt, require_rows=False)

    _run(outcome_counts(stream).writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return table_scan(stream.sparkSession, table, fmt)


def ok_documents(stream: DataFrame) -> DataFrame:
    """Each distinct ``ok`` response once: ``response_id, req_key, received_at, data``. A response
    is ``ok`` by what was received, whatever key it was requested by."""
    return (
        with_detail_outcome(stream.select("response_id", "req_key", "received_at", "status", "body"),
                            check_key=False)
        .where(F.col("outcome") == "ok")
        .select("response_id", "req_key", "received_at", F.col("body").alias("data"))
        .dropDuplicates(["response_id"])
    )


def stream_ingest_details(stream: DataFrame, table: str, checkpoint: str, fmt: str = "parquet") -> DataFrame:
    """Append every distinct ``ok`` response to the raw table exactly once (by the sink's own log)."""
    writer = ok_documents(stream).writeStream.outputMode("append").format(fmt).option("path", table)
    _run(writer, checkpoint)
    return table_scan(stream.sparkSession, table, fmt)


def latest_candidates(stream: DataFrame) -> DataFrame:
    """Per creature id, the latest ``ok`` object document seen so far (streaming aggregation)."""
    docs = (
        with_detail_outcome(stream.select("response_id", "req_key", "received_at", "status", "body"),
                            check_key=False, members=True)
        .where((F.col("outcome") == "ok") & (F.col("facts.kind") == "object"))
    )
    top = from_json_last("body", "id int, name string")
    fields = ["response_id", "received_at", "req_key", "name"]
    return (
        docs.select("response_id", "req_key", "received_at", top["id"].alias("id"),
                    F.when(member_kind("name") == "string", top["name"]).alias("name"))
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(F.struct(*fields), order_key(*LATEST)).alias("d"))
        .select("id", *[F.col("d")[f].alias(f) for f in fields])
    )


def upsert_latest(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge updated rows into the current table by id, keeping the latest row of each id."""
    fields = ["response_id", "received_at", "req_key", "name"]
    rows = updates if current is None else current.unionByName(updates)
    return (
        rows.groupBy("id").agg(F.max_by(F.struct(*fields), order_key(*LATEST)).alias("d"))
        .select("id", *[F.col("d")[f].alias(f) for f in fields])
    )


def stream_latest_per_id(stream: DataFrame, table: str, checkpoint: str, fmt: str = "parquet") -> DataFrame:
    """Keep one current row per creature id: each micro-batch's updated ids are upserted."""
    spark = stream.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        current = table_scan(spark, table, fmt) if table_exists(spark, table) else None
        table_overwrite(upsert_latest(current, batch), table, fmt, require_rows=False)

    _run(latest_candidates(stream).writeStream.outputMode("update").foreachBatch(publish), checkpoint)
    return table_scan(spark, table, fmt)
