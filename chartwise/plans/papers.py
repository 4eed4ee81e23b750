"""Code-repository links in paper texts.

The pattern runs inside the JVM (``regexp_extract_all``) over every text in
full; ``posexplode`` turns the matches of a text into rows numbered from 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.functions.text import repo_url_matches
from chartwise.plans._io import tables


def extract_repo_urls(papers: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per repository link found in a text, left to right:
    ``(doc_id, match_index, url)``. Repeated links give repeated rows; NULL or
    empty texts give none."""
    return papers.select(id_col, F.posexplode(repo_url_matches(text_col)).alias(
        "match_index", "url")).select(
        F.col(id_col).alias("doc_id"), F.col("match_index").cast("int"), "url")


def run_extract_repo_urls(spark: SparkSession, root: str) -> DataFrame:
    return extract_repo_urls(tables(spark, root).paper_texts)


# --- reference SQL (DuckDB) ------------------------------------------------------

EXTRACT_REPO_URLS_SQL = r"""
WITH m AS (
  SELECT doc_id, regexp_extract_all(text,
    '(?i)github\.com/[a-zA-Z0-9\-_./]+|bitbucket\.org/[a-zA-Z0-9\-_./]+|gitlab\.com/[a-zA-Z0-9\-_./]+|https?://(?:www\.)?git\.[a-zA-Z0-9\-_./]+'
  ) AS urls
  FROM paper_texts WHERE text IS NOT NULL)
SELECT doc_id, CAST(i - 1 AS INTEGER) AS match_index, urls[i] AS url
FROM m, range(1, len(urls) + 1) r(i)
"""
