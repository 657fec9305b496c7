"""Expected-result SQL (DuckDB dialect) for the document operators, used as independent tests."""

from __future__ import annotations

DUPLICATE_RAW_DOCUMENTS_SQL = """
SELECT data, count(*)::BIGINT AS n_rows FROM raw_documents GROUP BY data HAVING count(*) > 1
"""
