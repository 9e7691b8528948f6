"""Film-catalogue enrichment from stored searches and detail payloads.

The catalogue is never called from a task.  Searches and payloads are tables;
matching, validation, card building and the merge of newly fetched payloads
are joins and aggregations over them.  The fetch work list tells an outside
fetcher which ids it still has to download.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateia.functions.columns import is_json_object, json_members

# Image host of the film catalogue for 300-pixel-wide posters.
DEFAULT_POSTER_BASE = "https://image.tmdb.org/t/p/w300"
# Text shown when a film has no synopsis.
NO_SYNOPSIS = "Sem sinopse disponível."

# Members of a payload that the film card shows.
CARD_MEMBERS = ("title", "release_date", "overview", "poster_path", "vote_average", "vote_count", "runtime")

_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def latest_searches(searches: DataFrame) -> DataFrame:
    """Per searched title, the latest search and its first result's film id."""
    latest = searches.groupBy("title").agg(
        F.max("searched_at").alias("searched_at"),
        F.max_by("results", "searched_at").alias("results"))
    first = F.try_element_at(F.col("results"), F.lit(1))
    return latest.select("title", first["id"].alias("movie_id"), "searched_at")


def match_titles(titles: DataFrame, searches: DataFrame) -> DataFrame:
    """Every distinct non-NULL title with the film id of its latest search's first hit."""
    distinct = titles.where(F.col("title").isNotNull()).select("title").distinct()
    return (distinct.join(latest_searches(searches), "title", "left")
                    .select("title", "movie_id", F.col("searched_at").cast("timestamp_ntz")))


def valid_payloads(cache: DataFrame) -> DataFrame:
    """Cached payloads whose text parses as a JSON object (``{}`` included)."""
    return cache.where(is_json_object("json"))


def enrich_details(matches: DataFrame, cache: DataFrame) -> DataFrame:
    """Attach the usable cached payload to every matched title; misses keep their row."""
    usable = valid_payloads(cache).select("movie_id", "json")
    return matches.join(usable, "movie_id", "left").select("title", "movie_id", "json")


def payload_fetch_worklist(matches: DataFrame, cache: DataFrame) -> DataFrame:
    """Distinct matched film ids with no usable cached payload."""
    ids = matches.where(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    return ids.join(valid_payloads(cache).select("movie_id"), "movie_id", "left_anti")


def string_member(members: Column, name: str) -> Column:
    """A member that is a JSON string; NULL when absent, null or another type."""
    return F.when(F.schema_of_variant(members[name]) == "STRING", F.try_variant_get(members[name], "$", "string"))


def number_member(members: Column, name: str, to: str) -> Column:
    """A member that is a JSON number, as ``to``; NULL when absent, null or another type."""
    return F.when(F.schema_of_variant(members[name]).rlike(_NUMERIC_TYPES), F.try_variant_get(members[name], "$", to))


def parse_payloads(cache: DataFrame) -> DataFrame:
    """Validity and the film-card fields of every cached payload."""
    valid = is_json_object("json")
    v = json_members(F.when(valid, F.col("json")), *CARD_MEMBERS)
    return cache.select(
        "movie_id",
        valid.alias("valid"),
        string_member(v, "title").alias("title"),
        string_member(v, "release_date").alias("release_date"),
        string_member(v, "overview").alias("overview"),
        string_member(v, "poster_path").alias("poster_path"),
        number_member(v, "vote_average", "double").alias("vote_average"),
        number_member(v, "vote_count", "bigint").alias("vote_count"),
        number_member(v, "runtime", "bigint").alias("runtime"),
    )


def film_cards(details: DataFrame, poster_base: str = DEFAULT_POSTER_BASE) -> DataFrame:
    """The film card of every title with a search hit: heading, synopsis, numbers, poster."""
    hits = details.where(F.col("movie_id").isNotNull())
    v = json_members(F.coalesce(F.col("json"), F.lit("{}")), *CARD_MEMBERS)
    payload_title = string_member(v, "title")
    release = string_member(v, "release_date")
    runtime = F.coalesce(number_member(v, "runtime", "bigint"), F.lit(0))
    poster = string_member(v, "poster_path")
    year = F.coalesce(F.substring(release, 1, 4), F.lit(""))
    card_title = F.coalesce(payload_title, F.col("title"))
    return hits.select(
        "title", "movie_id",
        F.concat(card_title, F.lit(" ("), year, F.lit(")")).alias("heading"),
        F.coalesce(string_member(v, "overview"), F.lit(NO_SYNOPSIS)).alias("overview"),
        number_member(v, "vote_average", "double").alias("vote_average"),
        number_member(v, "vote_count", "bigint").alias("vote_count"),
        F.concat(runtime.cast("string"), F.lit(" min")).alias("runtime_label"),
        F.when(F.length(poster) > 0, F.concat(F.lit(poster_base), poster)).alias("poster_url"),
    )


def merge_payloads(cache: DataFrame, fetches: DataFrame) -> DataFrame:
    """Latest valid payload per film id: a valid fetch beats the cache, invalid text never enters.

    One aggregation picks, per id, the candidate with the highest
    (origin priority, time): fetches outrank cached payloads, later beats earlier.
    """
    cached = valid_payloads(cache).select(
        "movie_id", "json", F.col("cached_at").cast("timestamp_ntz").alias("stored_at"),
        F.lit("cache").alias("origin"), F.lit(0).alias("_priority"))
    fetched = fetches.where(is_json_object("json")).select(
        "movie_id", "json", F.col("fetched_at").cast("timestamp_ntz").alias("stored_at"),
        F.lit("fetch").alias("origin"), F.lit(1).alias("_priority"))
    candidates = cached.unionByName(fetched).where(F.col("movie_id").isNotNull())
    best = candidates.groupBy("movie_id").agg(
        F.max_by(F.struct("json", "stored_at", "origin"),
                 F.struct("_priority", "stored_at")).alias("_best"))
    return best.select("movie_id", "_best.json", "_best.stored_at", "_best.origin")
