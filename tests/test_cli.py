"""The command line runs a query over a folder of landed tables and writes its result."""

from __future__ import annotations

from lakefeed.__main__ import _queries, main
from lakefeed.plans import catalog

from compare import rows_of_spark


def test_query_to_parquet(spark, folder, scratch):
    out = f"{scratch}/cli-{folder.rsplit('/', 1)[-1]}"
    main(["query", "key_validation", "--folder", folder, "--out", out])
    got = rows_of_spark(spark.read.parquet(out))
    assert got == rows_of_spark(catalog.key_validation(spark, folder))


def test_every_query_is_offered():
    assert "catalogue_refresh" in _queries() and "output_root" not in _queries()
    assert len(_queries()) == 70
