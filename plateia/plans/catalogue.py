"""Film-catalogue jobs: title matching, payload validation, film cards, the
fetch work list and the payload-cache merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateia.operators import enrich
from plateia.session import work_path
from plateia.sources.exhibitions import read_raw
from plateia.sources.tables import read_table


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir).select(F.col("TITULO_BRASIL").alias("title"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


MATCH_TITLES_SQL = """
WITH t AS (SELECT DISTINCT TITULO_BRASIL AS title FROM exhibitions WHERE TITULO_BRASIL IS NOT NULL),
s AS (SELECT title, searched_at, results[1].id AS movie_id FROM title_search
      QUALIFY row_number() OVER (PARTITION BY title ORDER BY searched_at DESC) = 1)
SELECT t.title, s.movie_id, s.searched_at FROM t LEFT JOIN s USING (title)"""


def match_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exhibited title with the film id of its latest search's first hit."""
    return enrich.match_titles(_titles(spark, data_dir), _table(spark, data_dir, "title_search"))


_VALID_JSON = "(try(json(json)) IS NOT NULL AND json_type(try(json(json))) = 'OBJECT')"

ENRICH_DETAILS_SQL = "WITH m AS (" + MATCH_TITLES_SQL + f"""),
c AS (SELECT movie_id, json FROM payload_cache WHERE {_VALID_JSON})
SELECT m.title, m.movie_id, c.json FROM m LEFT JOIN c USING (movie_id)"""


def enrich_details_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matched title with its usable cached detail payload, or NULL."""
    matches = match_titles_job(spark, data_dir)
    return enrich.enrich_details(matches, _table(spark, data_dir, "payload_cache"))


def parse_payloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity and film-card fields of every cached payload."""
    return enrich.parse_payloads(_table(spark, data_dir, "payload_cache"))


def film_cards_job(spark: SparkSession, data_dir: str,
                   poster_base: str = enrich.DEFAULT_POSTER_BASE) -> DataFrame:
    """The film card of every exhibited title that has a search hit."""
    return enrich.film_cards(enrich_details_job(spark, data_dir), poster_base)


PAYLOAD_FETCH_WORKLIST_SQL = "WITH m AS (" + MATCH_TITLES_SQL + f""")
SELECT DISTINCT movie_id FROM m WHERE movie_id IS NOT NULL
  AND movie_id NOT IN (SELECT movie_id FROM payload_cache WHERE {_VALID_JSON} AND movie_id IS NOT NULL)"""


def payload_fetch_worklist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched film ids still to download: no usable cached payload."""
    return enrich.payload_fetch_worklist(match_titles_job(spark, data_dir),
                                         _table(spark, data_dir, "payload_cache"))


PAYLOAD_CACHE_MERGE_SQL = f"""
WITH c AS (SELECT movie_id, json, cached_at AS stored_at, 'cache' AS origin, 0 AS p FROM payload_cache WHERE {_VALID_JSON}),
f AS (SELECT movie_id, json, fetched_at AS stored_at, 'fetch' AS origin, 1 AS p FROM payload_fetches WHERE {_VALID_JSON}),
u AS (SELECT * FROM c UNION ALL SELECT * FROM f)
SELECT movie_id, json, stored_at, origin FROM u WHERE movie_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY p DESC, stored_at DESC) = 1"""


def payload_cache_merge_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Merge new fetches into the payload cache and store the result as a new snapshot.

    The snapshot goes to a fresh folder (``out`` or one under the shared
    checkpoint folder); the previous snapshot is never touched, so readers keep
    a complete cache until the new one is written.  Returns the stored snapshot.
    """
    merged = enrich.merge_payloads(_table(spark, data_dir, "payload_cache"),
                                   _table(spark, data_dir, "payload_fetches"))
    out = out or work_path(spark, "payload_cache", "snapshot")
    merged.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
