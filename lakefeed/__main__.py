"""Command line: run a harvest job, or a query over a folder of landed tables.

    python -m lakefeed listing --base-url URL --landing PATH --dest PATH --run-id N [--max-offset N --page-size 60]
    python -m lakefeed details --base-url URL --listing PATH --landing PATH --dest PATH --run-id N
    python -m lakefeed refine --raw PATH --dest PATH
    python -m lakefeed query NAME --folder PATH [--out PATH]
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from lakefeed.plans import catalog, harvest
from lakefeed.sources import http
from lakefeed.sources.tables import table_scan


def _queries() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(catalog, inspect.isfunction)
                  if f.__module__ == catalog.__name__ and not n.startswith("_")
                  and list(inspect.signature(f).parameters) == ["spark", "folder"])


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job or query."""
    parser = argparse.ArgumentParser(prog="lakefeed")
    sub = parser.add_subparsers(dest="command", required=True)
    listing = sub.add_parser("listing", help="scan the paged listing and publish the listing table")
    details = sub.add_parser("details", help="fetch one document per listed key and publish the raw table")
    for p in (listing, details):
        p.add_argument("--base-url", required=True)
        p.add_argument("--landing", required=True)
        p.add_argument("--dest", required=True)
        p.add_argument("--run-id", type=int, required=True)
        p.add_argument("--parallelism", type=int, default=4)
        p.add_argument("--max-failures", type=int, default=None,
                       help="refuse to publish when more pages or keys than this failed")
    listing.add_argument("--start-offset", type=int, default=0)
    listing.add_argument("--max-offset", type=int, help="last offset to request (default: to the end of the listing)")
    listing.add_argument("--page-size", type=int, default=60)
    details.add_argument("--listing", required=True)
    refine = sub.add_parser("refine", help="publish the typed table from the raw table")
    refine.add_argument("--raw", required=True)
    refine.add_argument("--dest", required=True)
    query = sub.add_parser("query", help="run one query over a folder of landed tables")
    query.add_argument("name", choices=_queries())
    query.add_argument("--folder", required=True)
    query.add_argument("--out", help="write the result as Parquet here instead of showing it")
    for p in (listing, details, refine):
        p.add_argument("--format", default="parquet", help="format of the published tables, such as delta")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"lakefeed-{args.command}").getOrCreate()
    if args.command in ("listing", "details"):
        endpoint = http.Endpoint(args.base_url, parallelism=args.parallelism)
    if args.command == "listing":
        result = harvest.run_listing(spark, endpoint, args.run_id, args.landing, args.dest,
                                     args.start_offset, args.max_offset, args.page_size, args.max_failures, fmt=args.format)
    elif args.command == "details":
        result = harvest.run_details(spark, endpoint, args.run_id, table_scan(spark, args.listing, args.format),
                                     args.landing, args.dest, args.max_failures, fmt=args.format)
    elif args.command == "refine":
        result = harvest.run_refine(spark, args.raw, args.dest, args.format)
    else:
        df = getattr(catalog, args.name)(spark, args.folder)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(50, truncate=False)
        return
    print(f"published {result.published.n_rows} rows to {result.published.path}")
    for name, counts in result.counts.items():
        print(name)
        counts.show(50, truncate=False)


if __name__ == "__main__":
    main()
