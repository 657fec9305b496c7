"""Operators over the paged listing: plan pages, unwrap them, pick the page used, walk next links.

A listing page is *usable* when it answered below 400 with a JSON object holding an array
``results``. Its elements are read once, map-side, by ``page_content``; later steps work on
element rows, so page bodies are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakefeed.functions.jsonfacts import page_content
from lakefeed.operators import payload
from lakefeed.operators.responses import FINAL, LATEST, order_key
from lakefeed.sources.tables import shared_folder


def page_plan(runs: DataFrame) -> DataFrame:
    """Offsets each listing run must request: ``start_offset`` stepping by ``page_size`` up to an
    inclusive ``max_offset``. Runs of other jobs or with missing parameters plan nothing."""
    planned = runs.where(
        (F.col("job") == "listing") & (F.col("page_size") > 0)
        & F.col("start_offset").isNotNull() & F.col("max_offset").isNotNull()
        & (F.col("max_offset") >= F.col("start_offset"))
    )
    offsets = F.sequence(F.col("start_offset"), F.col("max_offset"), F.col("page_size"))
    return planned.select(
        "run_id", F.explode(offsets).alias("req_offset"), F.col("page_size").alias("req_limit"))


def usable_pages(pages: DataFrame) -> DataFrame:
    """Usable page responses with their ``results`` elements and ``next_url``, the page's ``next`` member
    when it is a string: one row per landed row. Each body is decoded once."""
    return (
        pages.where("status < 400")
        .select("response_id", "run_id", "req_offset", "req_limit", "attempt", "received_at",
                page_content("body").alias("page"))
        .where("page is not null")
        .select("*", "page.elements", "page.next_url").drop("page")
    )


def unwrap_pages(pages: DataFrame) -> DataFrame:
    """All elements of every distinct usable page, as JSON text, repeats across pages kept."""
    return (
        usable_pages(pages)
        .select("response_id", "req_offset", F.explode("elements").alias("e"))
        .select("response_id", "req_offset", F.col("e.position").alias("position"),
                F.col("e.text").alias("record"))
        .dropDuplicates(["response_id", "position"])
    )


def pick_pages(pages: DataFrame, by: list[str], order: tuple[str, ...]) -> DataFrame:
    """For each group ``by``, the usable page response that is greatest by ``order``:
    its ``by`` columns, ``response_id``, ``received_at`` and elements."""
    chosen = F.max_by(F.struct("response_id", "received_at", "elements"), order_key(*order))
    return (
        usable_pages(pages)
        .groupBy(*by).agg(chosen.alias("page"))
        .select(*by, "page.response_id", "page.received_at", "page.elements")
    )


def _records(chosen: DataFrame, keep: list[str]) -> DataFrame:
    return (
        chosen.select(*keep, F.explode("elements").alias("e"))
        .where(F.col("e.kind") == "object")
        .select(*keep, F.col("e.position").alias("position"),
                F.col("e.name").alias("name"), F.col("e.url").alias("url"))
    )


def run_pages(pages: DataFrame) -> DataFrame:
    """The page each listing run used per offset: highest attempt, then latest, then highest id."""
    return pick_pages(pages, ["run_id", "req_offset"], FINAL)


def listing_records(pages: DataFrame) -> DataFrame:
    """Records of each run's used pages: ``run_id, req_offset, position, name, url``."""
    return _records(run_pages(pages), ["run_id", "req_offset"])


def paged_scan(pages: DataFrame) -> DataFrame:
    """The listing read as one table: per page (offset, limit), the freshest usable response of
    any run; one row per object element, names kept exactly, nothing deduplicated across pages."""
    chosen = pick_pages(pages, ["req_offset", "req_limit"], LATEST)
    return _records(chosen, ["req_offset", "req_limit"])


def listing_overlaps(pages: DataFrame) -> DataFrame:
    """Names a listing run saw on two or more offsets: the trace of a collection that shifted."""
    return (
        listing_records(pages)
        .where(F.col("name").isNotNull())
        .groupBy("run_id", "name")
        .agg(F.countDistinct("req_offset").alias("n_pages"), F.min("req_offset").alias("first_offset"))
        .where(F.col("n_pages") >= 2)
    )


def listed_names(pages: DataFrame, non_empty: bool = True) -> DataFrame:
    """String ``name`` members of object elements on every usable page response, with the
    response's ``received_at``, ``response_id`` and the element's position, url included."""
    rows = (
        usable_pages(pages)
        .select("response_id", "received_at", F.explode("elements").alias("e"))
        .where((F.col("e.kind") == "object") & F.col("e.name").isNotNull())
        .select("response_id", "received_at", F.col("e.position").alias("position"),
                F.col("e.name").alias("name"), F.col("e.url").alias("url"))
    )
    return rows.where(F.col("name") != "") if non_empty else rows


def listing_record_texts(pages: DataFrame) -> DataFrame:
    """Object elements of ``results`` on every distinct usable page response, as JSON text
    (``record``), with their member kinds, one row per element."""
    return (
        usable_pages(pages)
        .select("response_id", F.explode("elements").alias("e"))
        .where(F.col("e.kind") == "object")
        .select("response_id", F.col("e.position").alias("position"),
                F.col("e.text").alias("record"), F.col("e.members").alias("members"))
        .dropDuplicates(["response_id", "position"])
    )


def records_to_table(pages: DataFrame) -> DataFrame:
    """Listing records as a table whose columns and types come from the records themselves."""
    return payload.records_to_table(listing_record_texts(pages), "record", members="members")


def _query_int(url: Column, name: str) -> Column:
    return F.try_parse_url(url, F.lit("QUERY"), F.lit(name)).try_cast("int")


def follow_next_links(runs: DataFrame, page_responses: DataFrame) -> DataFrame:
    """Walk each listing run from its first page along every page's ``next`` link.

    A run's page at (offset, limit) is its usable response with the highest attempt, then latest,
    then highest id. Hop 0 is the page at (start_offset, page_size); each next hop is the page
    named by the ``offset`` and ``limit`` of the current page's ``next``. The walk stops when
    ``next`` is not such a link, the page is missing, or an offset repeats.

    The walk is computed by pointer doubling: round k extends every walk by 2^k hops through a
    table of 2^k-hop jumps, and squares the jump table, so a run of n pages needs about log2(n)
    rounds of two joins instead of n. Each round is checkpointed to the shared folder so its plan
    stays flat. Walks are cut at the first repeated offset afterwards.
    """
    spark = runs.sparkSession
    shared_folder(spark)
    chosen = F.max_by(F.struct("elements", "next_url"), order_key(*FINAL))
    nodes = (
        usable_pages(page_responses)
        .groupBy("run_id", "req_offset", "req_limit").agg(chosen.alias("p"))
        .select("run_id", F.col("req_offset").alias("off"), F.col("req_limit").alias("lim"),
                F.size("p.elements").alias("n_records"),
                _query_int(F.col("p.next_url"), "offset").alias("next_off"),
                _query_int(F.col("p.next_url"), "limit").alias("next_lim"))
        .checkpoint()
    )
    targets = nodes.select("run_id", F.col("off").alias("to_off"), F.col("lim").alias("to_lim"))
    jump = (
        nodes.withColumnRenamed("next_off", "to_off").withColumnRenamed("next_lim", "to_lim")
        .join(targets, ["run_id", "to_off", "to_lim"])
        .select("run_id", "off", "lim", "to_off", "to_lim")
        .checkpoint()
    )
    starts = runs.where((F.col("job") == "listing") & F.col("start_offset").isNotNull()
                        & F.col("page_size").isNotNull())
    path = (
        starts.select("run_id", F.col("start_offset").alias("off"), F.col("page_size").alias("lim"))
        .join(nodes.select("run_id", "off", "lim"), ["run_id", "off", "lim"])
        .select("run_id", F.lit(0).alias("hop"), "off", "lim")
        .checkpoint()
    )
    # A walk without a repeated offset visits at most as many pages as its run has.
    longest = nodes.groupBy("run_id").count().agg(F.max("count")).first()[0] or 0
    step = 1
    while step <= longest:
        ext = (
            path.join(jump, ["run_id", "off", "lim"])
            .select("run_id", (F.col("hop") + step).alias("hop"),
                    F.col("to_off").alias("off"), F.col("to_lim").alias("lim"))
        )
        path = path.unionByName(ext).checkpoint()
        step *= 2
        if step > longest:
            break
        second = jump.select("run_id", F.col("off").alias("mid_off"), F.col("lim").alias("mid_lim"),
                             F.col("to_off").alias("end_off"), F.col("to_lim").alias("end_lim"))
        jump = (
            jump.withColumnRenamed("to_off", "mid_off").withColumnRenamed("to_lim", "mid_lim")
            .join(second, ["run_id", "mid_off", "mid_lim"])
            .select("run_id", "off", "lim", F.col("end_off").alias("to_off"), F.col("end_lim").alias("to_lim"))
            .checkpoint()
        )
    first_visit = path.groupBy("run_id", "off").agg(F.min("hop").alias("first_hop"))
    repeats = (
        path.join(first_visit, ["run_id", "off"])
        .where(F.col("hop") > F.col("first_hop"))
        .groupBy("run_id").agg(F.min("hop").alias("cut"))
    )
    return (
        path.join(repeats, "run_id", "left")
        .where(F.col("cut").isNull() | (F.col("hop") < F.col("cut")))
        .join(nodes, ["run_id", "off", "lim"])
        .select("run_id", F.col("hop").cast("int").alias("hop"), F.col("off").alias("req_offset"),
                F.col("n_records").cast("int").alias("n_records"))
    )
