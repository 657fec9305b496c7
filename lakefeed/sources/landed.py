"""Landed tables: what the harvest jobs received and wrote, read with their declared schemas.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``). Declaring the schema keeps
reads from depending on files' footers and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakefeed.functions.schemas import LANDED_DDL


def landed_path(folder: str, table: str) -> str:
    """Path of a landed table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_landed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one landed table (``page_responses``, ``detail_responses``, ``raw_documents``,
    ``listing_snapshot`` or ``harvest_runs``) with its declared schema."""
    return spark.read.schema(LANDED_DDL[table]).parquet(landed_path(folder, table))
