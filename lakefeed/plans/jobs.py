"""The harvest jobs: publish the listing, raw and typed tables, and keep them up to date.

Each job takes the landed responses (what the catalogue answered) as DataFrames and a destination
path, computes its table on the executors, and replaces the destination whole through
``table_overwrite``. A job with nothing usable to publish raises ``NothingToPublish`` and leaves the
old table as it was. Jobs return the published table and the counts they report.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefeed.functions.outcomes import with_page_outcome
from lakefeed.operators import documents, keys, pages, resource_tables, resources
from lakefeed.operators.payload import expand_struct
from lakefeed.sources.tables import NothingToPublish, Published, remove_own_folder, shared_folder, table_overwrite, table_scan


class TooManyFailures(NothingToPublish):
    """Raised instead of publishing when more pages or keys failed than the job allows."""


def _check_failures(failed: DataFrame, limit: int | None, what: str) -> None:
    if limit is None:
        return
    n = failed.count()
    if n > limit:
        raise TooManyFailures(f"{n} {what} failed, more than the {limit} allowed")


@dataclass
class JobResult:
    """A published table and the figures its job reports, as small DataFrames."""

    published: Published
    table: DataFrame
    counts: dict[str, DataFrame]


def ingest_listing(page_responses: DataFrame, dest: str, fmt: str = "parquet",
                   max_failures: int | None = None) -> JobResult:
    """Refresh the listing table: per listing run and offset, the records of the usable page with
    the highest attempt (then latest, then highest id), in array order.

    Reports records per page and pages per outcome. With ``max_failures``, the table is not
    replaced when more pages (run and offset) than that ended without a usable response.
    """
    records = pages.listing_records(page_responses)
    if max_failures is not None:
        requested = page_responses.select("run_id", "req_offset").distinct()
        usable = pages.usable_pages(page_responses).select("run_id", "req_offset").distinct()
        _check_failures(requested.join(usable, ["run_id", "req_offset"], "left_anti"), max_failures, "pages")
    published = table_overwrite(records, dest, fmt)
    table = table_scan(records.sparkSession, dest, fmt)
    per_page = table.groupBy("run_id", "req_offset").agg(F.count(F.lit(1)).alias("n_records"))
    per_outcome = (
        with_page_outcome(page_responses.select("response_id", "status", "body"))
        .select("response_id", "outcome").dropDuplicates(["response_id"])
        .groupBy("outcome").agg(F.count(F.lit(1)).alias("n_pages"))
    )
    return JobResult(published, table, {"records_per_page": per_page, "pages_per_outcome": per_outcome})


def key_outcomes(listing: DataFrame, answers: DataFrame) -> DataFrame:
    """One outcome per distinct listed key: ``bad_request`` for null or empty keys, the answer's
    outcome when one was received, else ``unanswered``."""
    distinct = listing.select("name").distinct()
    joined = distinct.join(answers, F.col("name") == F.col("req_key"), "left")
    outcome = (
        F.when(F.col("name").isNull() | (F.col("name") == ""), "bad_request")
        .otherwise(F.coalesce(F.col("outcome"), F.lit("unanswered")))
    )
    return joined.select("name", outcome.alias("outcome"))


def ingest_details(listing: DataFrame, detail_responses: DataFrame, dest: str,
                   fmt: str = "parquet", max_failures: int | None = None) -> JobResult:
    """Refresh the raw table: one row per listed row whose key's answer is ``ok``, holding the key
    and the document exactly as received. Each distinct key is answered once, then joined back to
    the listing, so a key listed n times gives n rows.

    Reports one outcome per distinct key and the number of keys per outcome. With
    ``max_failures``, the table is not replaced when more distinct keys than that are not ``ok``.
    """
    answers = keys.answers(detail_responses, with_body=True)
    if max_failures is not None:
        outcomes = key_outcomes(listing, keys.answers(detail_responses))
        _check_failures(outcomes.where(F.col("outcome") != "ok"), max_failures, "keys")
    ok = answers.where(F.col("outcome") == "ok")
    raw = (
        listing.where(F.col("name").isNotNull() & (F.col("name") != "")).select("name")
        .join(ok, F.col("name") == F.col("req_key"), "inner")
        .select("name", F.col("body").alias("data"))
    )
    published = table_overwrite(raw, dest, fmt)
    per_key = key_outcomes(listing, answers.select("req_key", "outcome"))
    return JobResult(published, table_scan(raw.sparkSession, dest, fmt), {
        "key_outcomes": per_key,
        "keys_per_outcome": per_key.groupBy("outcome").agg(F.count(F.lit(1)).alias("n_keys")),
    })


def refine_details(raw: DataFrame, dest: str, fmt: str = "parquet", keep: list[str] | None = None) -> JobResult:
    """Refresh the typed table from the raw table: ``keep`` columns plus the 19 declared columns,
    one row per raw row. A plain scan, parse and write: no shuffle."""
    typed = expand_struct(documents.typed(raw, "data", keep), "doc", keep)
    published = table_overwrite(typed, dest, fmt)
    return JobResult(published, table_scan(raw.sparkSession, dest, fmt), {})


def document_history(detail_responses: DataFrame, dest: str, fmt: str = "parquet") -> JobResult:
    """Refresh the history table: every version of each creature's document, with the time it held."""
    published = table_overwrite(documents.document_history(detail_responses), dest, fmt, require_rows=False)
    return JobResult(published, table_scan(detail_responses.sparkSession, dest, fmt), {})


def creature_dimension(detail_responses: DataFrame, resource_responses: DataFrame, dest: str, fmt: str = "parquet") -> JobResult:
    """Refresh the creature dimension: each current creature with what its linked documents tell of it."""
    published = table_overwrite(resources.creature_dimension(detail_responses, resource_responses), dest, fmt, require_rows=False)
    return JobResult(published, table_scan(detail_responses.sparkSession, dest, fmt), {})


def _exact_case_session(spark: SparkSession) -> SparkSession:
    """A session with the same settings in which columns whose names differ in case are different columns."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


def refine_resources(resource_responses: DataFrame, dest_root: str, fmt: str = "parquet", at_once: int = 4) -> JobResult:
    """Refresh one typed table per kind of linked resource, and the table of their columns.

    A kind's table stands under ``tables/``, in the folder that ``resource_tables.folder_name`` gives, and has
    one row per resource. Its columns, nested ones included, are inferred from all of the kind's documents.
    The result is the table ``columns``. Documents are written once to the shared folder, by kind, so that
    each table reads its own only; ``at_once`` tables are written side by side. Tables with names that differ
    only in case must be read with ``spark.sql.caseSensitive`` set."""
    root = dest_root.rstrip("/")
    spark = resource_responses.sparkSession
    staged = f"{shared_folder(spark)}/resources-{uuid.uuid4().hex}"
    try:
        resource_tables.current_documents(resource_responses).write.partitionBy("folder").parquet(staged)
        docs = _exact_case_session(spark).read.schema(resource_tables.DOCUMENTS_DDL).parquet(staged)
        columns = resource_tables.inferred_columns(docs).checkpoint()
        schemas = defaultdict(dict)
        for row in columns.select("kind", "path", "column_type").collect():
            schemas[row["kind"]][tuple(row["path"])] = row["column_type"]

        def publish(kind: str) -> None:
            own = docs.where(F.col("folder") == f"kind-{kind}")
            typed = resource_tables.typed_documents(own, resource_tables.schema_from(schemas[kind]))
            table_overwrite(typed, f"{root}/tables/{resource_tables.folder_name(kind)}", fmt)

        with ThreadPoolExecutor(at_once) as pool:
            list(pool.map(publish, schemas))
        published = table_overwrite(resource_tables.table_columns(columns), f"{root}/columns", fmt, require_rows=False)
    finally:
        remove_own_folder(spark, staged)
    return JobResult(published, table_scan(spark, f"{root}/columns", fmt), {})


def quarantine_raw_documents(raw: DataFrame, typed_dest: str, quarantine_dest: str,
                             fmt: str = "parquet") -> JobResult:
    """Split the raw table before typing: rows that give a usable typed row go to the typed table,
    the others, with the first failing reason, to the quarantine table.

    Reasons: ``not_json``, ``not_object``, ``bad_id``. The rows are checked once and checkpointed
    to the shared folder, so both tables are written from one pass of the JSON check.
    Reports rows per reason.
    """
    spark = raw.sparkSession
    shared_folder(spark)
    checked = documents.quarantine_reasons(raw).checkpoint()
    passing = documents.refine(checked.where(F.col("reason").isNull()).select("data"))
    table_overwrite(passing, typed_dest, fmt, require_rows=False)
    published = table_overwrite(checked.where(F.col("reason").isNotNull()), quarantine_dest, fmt,
                                require_rows=False)
    table = table_scan(spark, quarantine_dest, fmt)
    return JobResult(published, table, {
        "rows_per_reason": table.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows")),
    })


def merged_listing(old: DataFrame, page_responses: DataFrame) -> DataFrame:
    """The listing upserted by name: every name old or newly listed, its url from the newest
    listing (latest response, then highest id, then lowest position), else from the old table."""
    new = (
        pages.listed_names(page_responses)
        .groupBy("name")
        .agg(F.max_by(F.struct("url", "received_at"),
                      F.struct("received_at", "response_id", (-F.col("position")).alias("p"))).alias("n"))
        .select("name", F.col("n.url").alias("new_url"), F.col("n.received_at").alias("last_listed_at"))
    )
    before = (
        old.where(F.col("name").isNotNull() & (F.col("name") != ""))
        .groupBy("name").agg(F.max("url").alias("old_url"), F.lit(True).alias("in_old"))
    )
    merged = new.join(before, "name", "full_outer")
    return merged.select(
        "name",
        F.when(F.col("last_listed_at").isNotNull(), F.col("new_url")).otherwise(F.col("old_url")).alias("url"),
        "last_listed_at",
        F.coalesce(F.col("in_old"), F.lit(False)).alias("in_old"),
    )


def merge_listing(old: DataFrame, page_responses: DataFrame, dest: str, fmt: str = "parquet") -> JobResult:
    """Upsert the listing table at ``dest`` by name; names not listed again are kept."""
    merged = merged_listing(old, page_responses)
    published = table_overwrite(merged, dest, fmt)
    return JobResult(published, table_scan(merged.sparkSession, dest, fmt), {})


def resume_listing_pages(runs: DataFrame, page_responses: DataFrame) -> DataFrame:
    """Pages a stopped listing run still has to request: its planned offsets without a usable
    response from that same run."""
    planned = pages.page_plan(runs.where(F.col("state") == "stopped"))
    done = pages.usable_pages(page_responses).select("run_id", "req_offset").distinct()
    return planned.join(done, ["run_id", "req_offset"], "left_anti")


def catalogue_refresh(page_responses: DataFrame, detail_responses: DataFrame, dest_root: str,
                      fmt: str = "parquet") -> JobResult:
    """End to end, in order: publish the listing (distinct names on usable pages), then the raw
    table (each listed name's answer when it is a non-empty JSON object), then the typed table.

    The result is the typed table summarised per name: ``name, id, n_moves``. A stage with nothing
    usable raises ``NothingToPublish`` and the later stages do not run.
    """
    root = dest_root.rstrip("/")
    spark = page_responses.sparkSession
    listed = pages.listed_names(page_responses, non_empty=False).select("name").distinct()
    table_overwrite(listed, f"{root}/listing", fmt)
    listing = table_scan(spark, f"{root}/listing", fmt)

    docs = keys.document_answers(detail_responses)
    raw = listing.join(docs, F.col("name") == F.col("req_key"), "inner").select(
        "name", F.col("body").alias("data"))
    table_overwrite(raw, f"{root}/raw", fmt)

    typed = refine_details(
        table_scan(spark, f"{root}/raw", fmt).withColumnRenamed("name", "listed_name"),
        f"{root}/typed", fmt, keep=["listed_name"])
    moves = F.col("moves")
    summary = typed.table.select(
        F.col("listed_name").alias("name"), "id",
        F.when(moves.isNotNull(), F.size(moves)).alias("n_moves"))
    return JobResult(typed.published, summary, {})
