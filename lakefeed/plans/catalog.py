"""Queries over a folder of landed tables, one function per query, each ``(spark, folder)``.

``folder`` holds ``page_responses``, ``detail_responses``, ``resource_responses``, ``raw_documents``,
``listing_snapshot`` and ``harvest_runs`` as Parquet. Each function reads what it needs with the declared schemas and
returns a DataFrame. Jobs that publish tables write them, in the format ``lakefeed.table.format``
names (Parquet by default), under ``lakefeed.output.dir`` when the session sets it, else under the
shared ``spark.checkpoint.dir``, and return what they published.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefeed.functions.schemas import PAGE_DDL
from lakefeed.operators import crawl, documents, keys, pages, payload, resources, responses, sketches
from lakefeed.plans import jobs, runs
from lakefeed.sources.landed import read_landed
from lakefeed.sources.tables import shared_folder
from lakefeed.streaming import details as streams


def _output_base(spark: SparkSession) -> str:
    return (spark.conf.get("lakefeed.output.dir", None) or f"{shared_folder(spark)}/lakefeed-output").rstrip("/")


def output_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a publishing job."""
    return f"{_output_base(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def table_format(spark: SparkSession) -> str:
    """Format of published tables: ``lakefeed.table.format`` (for example ``delta``), else Parquet."""
    return spark.conf.get("lakefeed.table.format", None) or "parquet"


def _pages(spark, folder):
    return read_landed(spark, folder, "page_responses")


def _details(spark, folder):
    return read_landed(spark, folder, "detail_responses")


def _raw(spark, folder):
    return read_landed(spark, folder, "raw_documents")


def _listing(spark, folder):
    return read_landed(spark, folder, "listing_snapshot")


def _runs(spark, folder):
    return read_landed(spark, folder, "harvest_runs")


def _resources(spark, folder):
    return read_landed(spark, folder, "resource_responses")


def _raw_docs(spark, folder, *fields):
    return documents.typed(_raw(spark, folder), fields=fields)


# Fetch outcomes and landed responses.

def fetch_json(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch outcome of every distinct landed detail response, the basis of what is kept or reported."""
    return responses.fetch_outcomes(_details(spark, folder))


def drop_empty_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct detail responses that carry a real document, bodies exactly as received."""
    return responses.drop_empty_payloads(_details(spark, folder))


def failed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing or detail request that gave no usable data, with outcome, status and error."""
    return responses.failed_requests(_pages(spark, folder), _details(spark, folder))


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Responses and records per run and outcome: the figures each harvest stage reports."""
    return responses.stage_counts(_pages(spark, folder), _details(spark, folder))


def settled_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per details run and key: attempts made and the outcome the key finally settled on."""
    return responses.settled_outcomes(_details(spark, folder))


def retry_recoveries(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that failed in a run but were fetched on a retry, with how the first attempt failed."""
    return responses.retry_recoveries(_details(spark, folder))


def payload_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count and UTF-8 size profile of landed bodies per outcome, for capacity planning."""
    return responses.payload_size_stats(_details(spark, folder))


def largest_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty largest ok documents, which bound row sizes and parse memory."""
    return responses.largest_documents(_details(spark, folder))


def top_requested_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The ten keys with the most distinct requests: the hot keys of the request load."""
    return responses.top_requested_keys(_details(spark, folder))


# The paged listing.

def page_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Offsets each listing run must request, from its start to an inclusive maximum."""
    return pages.page_plan(_runs(spark, folder))


def unwrap_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every element of every usable listing page, as JSON text, repeats kept."""
    return pages.unwrap_pages(_pages(spark, folder))


def paged_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The listing as one table: per page, the freshest usable response of any run."""
    return pages.paged_scan(_pages(spark, folder))


def records_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Listing records as a table whose columns and types are inferred from the records."""
    return pages.records_to_table(_pages(spark, folder))


def listing_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Names a listing run saw on more than one page: the trace of a shifting collection."""
    return pages.listing_overlaps(_pages(spark, folder))


def follow_next_links(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing run walked from its first page along every page's next link."""
    return pages.follow_next_links(_runs(spark, folder), _pages(spark, folder))


def parse_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Listing page bodies parsed against the declared page schema, one row per response."""
    parsed = payload.parse_payload(_pages(spark, folder).select("response_id", "body"),
                                   PAGE_DDL, column="body", into="page")
    return parsed.select("response_id", "page").dropDuplicates(["response_id"])


def listing_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Names that entered (``added``) or left (``removed``) the listing since the old table."""
    old = _listing(spark, folder).where(F.col("name").isNotNull() & (F.col("name") != "")).select("name")
    new = pages.listed_names(_pages(spark, folder)).select("name")
    added = new.join(old, "name", "left_anti").distinct().withColumn("change", F.lit("added"))
    removed = old.join(new, "name", "left_anti").distinct().withColumn("change", F.lit("removed"))
    return added.unionByName(removed)


def resume_listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that stopped listing runs still have to request."""
    return jobs.resume_listing_pages(_runs(spark, folder), _pages(spark, folder))


def merge_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the listing upserted by name: new names added, urls refreshed, old names kept."""
    result = jobs.merge_listing(_listing(spark, folder), _pages(spark, folder),
                               output_root(spark, "listing"), table_format(spark))
    return result.table


def ingest_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the listing table from each run's usable pages; reports pages and records."""
    return jobs.ingest_listing(_pages(spark, folder), output_root(spark, "listing"), table_format(spark)).table


# Keys and the keyed lookup.

def select_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The key column of the listing exactly as stored: the work list of the detail fetch."""
    return keys.select_keys(_listing(spark, folder))


def request_url(spark: SparkSession, folder: str) -> DataFrame:
    """Detail request URL per listed row, the key encoded as one path segment."""
    return keys.request_url(_listing(spark, folder))


def key_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct listed name: null, empty, padded, URL-unsafe and repeated flags."""
    return keys.key_validation(_listing(spark, folder))


def keyed_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listed row whose key's latest answer is ok: the lookup as an inner join."""
    return keys.keyed_fetch(_listing(spark, folder), _details(spark, folder))


def listed_key_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed key: requests made, latest outcome and whether any was ok."""
    return keys.listed_key_status(_listing(spark, folder), _details(spark, folder))


def resume_detail_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Listed keys with no ok document yet: what a restarted details run still fetches."""
    return keys.resume_detail_keys(_listing(spark, folder), _details(spark, folder))


def key_name_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Ok documents whose own name is not the key they were requested by."""
    return keys.key_name_mismatches(_details(spark, folder))


def pack_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing row as JSON text, nulls written and non-ASCII kept literal."""
    return payload.pack_payload(_listing(spark, folder), ["name", "url"])


def ingest_details(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the raw table: per listed row, its key's ok document exactly as received."""
    result = jobs.ingest_details(_listing(spark, folder), _details(spark, folder),
                                 output_root(spark, "raw"), table_format(spark))
    return result.table


def catalogue_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """List, fetch and type end to end, then report each creature's id and number of moves."""
    return jobs.catalogue_refresh(_pages(spark, folder), _details(spark, folder),
                                  output_root(spark, "catalogue"), table_format(spark)).table


# Creature documents.

def explode_abilities(spark: SparkSession, folder: str) -> DataFrame:
    """Child table of ability slots of every stored document."""
    return documents.explode_abilities(_raw_docs(spark, folder, "id", "abilities"))


def explode_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Child table of form links of every stored document."""
    return documents.explode_forms(_raw_docs(spark, folder, "id", "forms"))


def explode_game_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Child table of per-version game indices of every stored document."""
    return documents.explode_game_indices(_raw_docs(spark, folder, "id", "game_indices"))


def explode_held_items(spark: SparkSession, folder: str) -> DataFrame:
    """Child table of held items and their per-version rarities (both array levels)."""
    return documents.explode_held_items(_raw_docs(spark, folder, "id", "held_items"))


def explode_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Child table of moves and how each is learned per version group (both array levels)."""
    return documents.explode_moves(_raw_docs(spark, folder, "id", "moves"))


def explode_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Child table of base stats of every stored document."""
    return documents.explode_stats(_raw_docs(spark, folder, "id", "stats"))


def explode_types(spark: SparkSession, folder: str) -> DataFrame:
    """Child table of current type slots of every stored document."""
    return documents.explode_types(_raw_docs(spark, folder, "id", "types"))


def explode_past_types(spark: SparkSession, folder: str) -> DataFrame:
    """Child table of past types per generation (both array levels)."""
    return documents.explode_past_types(_raw_docs(spark, folder, "id", "past_types"))


def flatten_sprites(spark: SparkSession, folder: str) -> DataFrame:
    """One row per image URL in each stored document's sprites."""
    return documents.flatten_sprites(_raw_docs(spark, folder, "id", "sprites"))


def linked_resource_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct linked resource URL, its kind and how often documents link it."""
    return documents.linked_resource_urls(_raw_docs(spark, folder, *documents.LINK_FIELDS))


def typed_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and null rows per declared top-level column of the typed raw table."""
    return documents.typed_null_profile(_raw_docs(spark, folder))


def creature_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per distinct stored document: sizes, stat total, primary type."""
    return documents.creature_summary(_raw(spark, folder))


def type_stat_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Mean base stat per creature type and stat over distinct stored documents."""
    return documents.type_stat_averages(_raw(spark, folder))


def move_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct creatures able to learn each move."""
    return documents.move_popularity(_raw_docs(spark, folder, "id", "moves"))


def ability_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct creatures having each ability, and having it hidden."""
    return documents.ability_popularity(_raw_docs(spark, folder, "id", "abilities"))


def duplicate_raw_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Raw document texts stored more than once, byte for byte."""
    return documents.duplicate_raw_documents(_raw(spark, folder))


def latest_document_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """Per creature id, the most recently received ok document."""
    return documents.latest_document_per_id(_details(spark, folder))


def document_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per creature id: added, removed, changed or same between the raw table and the latest fetch."""
    return documents.document_changes(_raw(spark, folder), _details(spark, folder))


def document_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every version of each creature's document with the time it held."""
    return jobs.document_history(_details(spark, folder), output_root(spark, "history"), table_format(spark)).table


def undeclared_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level members of fetched documents that the declared schema lacks: schema drift."""
    return documents.undeclared_fields(_details(spark, folder))


def lost_scalar_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per top-level scalar field, values sent and values lost to permissive typing."""
    return documents.lost_scalar_values(_details(spark, folder))


def quarantine_raw_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Split the raw table into typed rows and quarantined rows; returns the quarantined ones with reasons."""
    root = output_root(spark, "refine")
    result = jobs.quarantine_raw_documents(_raw(spark, folder), f"{root}/typed", f"{root}/quarantine",
                                           table_format(spark))
    return result.table


def refine_details(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the typed table (19 declared columns) from the raw table."""
    return jobs.refine_details(_raw(spark, folder), output_root(spark, "typed"), table_format(spark)).table


# Runs.

def run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per harvest run: responses received, how many were usable, and duration."""
    return runs.run_outcomes(_runs(spark, folder), _pages(spark, folder), _details(spark, folder))


def interrupted_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Stopped runs, how many restarts resumed them, and how the first restart ended."""
    return runs.interrupted_runs(_runs(spark, folder))


def run_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and stage: responses, URLs, landing span, responses per second, mean duration."""
    return runs.run_throughput(_pages(spark, folder), _details(spark, folder))


def document_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Per creature id: ok responses and distinct typed revisions over time."""
    return documents.document_revisions(_details(spark, folder))


# Estimates.

def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct keys requested per details run (HyperLogLog++)."""
    return sketches.approx_distinct_keys(_details(spark, folder))


def latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 95th and 99th percentile request latency per stage."""
    return sketches.latency_quantiles(_pages(spark, folder), _details(spark, folder))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys holding at least 5% of all distinct requests, with their request counts."""
    return sketches.approx_hot_keys(_details(spark, folder))


def sampled_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Types of the top-level members of ok documents, inferred from a random sample."""
    return sketches.sampled_schema_inference(_details(spark, folder))


def crawl_linked_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl from the links of every fetched creature document, answering urls from landed
    responses, level by level until no new url appears."""
    seeds = documents.document_links(_details(spark, folder))
    return crawl.crawl_linked_resources(seeds, crawl.landed_fetcher(
        _resources(spark, folder).unionByName(_details(spark, folder).drop("run_id", "req_key"))))


def learnset_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Every move a creature can learn, with the move's own power, type and damage class."""
    return resources.learnset_facts(_raw_docs(spark, folder, "id", "moves", "types"), _resources(spark, folder))


def type_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly attacks of each type hit each creature, over all of its types."""
    return resources.type_matchups(_raw_docs(spark, folder, "id", "types"), _resources(spark, folder))


def creature_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the creature dimension: species' traits, predecessor, generation and home region of each creature."""
    return jobs.creature_dimension(_details(spark, folder), _resources(spark, folder), output_root(spark, "creatures"),
                                   table_format(spark)).table


def refine_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one typed table per kind of linked resource, with inferred columns, and report every table's columns."""
    return jobs.refine_resources(_resources(spark, folder), output_root(spark, "resources"), table_format(spark)).table


def evolution_stages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stage of every evolution chain, with the species it evolves from."""
    return resources.evolution_stages(_resources(spark, folder))


# Streams over the landed detail responses.

def _stream_paths(spark: SparkSession, job: str, folder: str) -> tuple[str, str, str]:
    """Table, checkpoint and format of a stream: the same for each run over a folder, so that it resumes."""
    root = f"{_output_base(spark)}/{job}-{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:12]}-{table_format(spark)}"
    return f"{root}/table", f"{root}/checkpoint", table_format(spark)


def _detail_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The landed detail responses as a stream. As a glob, the path fits one file and a folder of parts."""
    return streams.read_detail_stream(spark, f"{folder}/detail_responses.parque[t]")


def stream_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Continuously maintained counts of distinct responses per UTC hour and outcome."""
    return streams.stream_outcome_counts(_detail_stream(spark, folder), *_stream_paths(spark, "outcome-counts", folder))


def stream_ingest_details(spark: SparkSession, folder: str) -> DataFrame:
    """Append each distinct ok response to the raw table exactly once, as it lands."""
    return streams.stream_ingest_details(_detail_stream(spark, folder), *_stream_paths(spark, "raw-stream", folder))


def stream_latest_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """Continuously upserted latest ok document per creature id."""
    return streams.stream_latest_per_id(_detail_stream(spark, folder), *_stream_paths(spark, "latest-per-id", folder))
