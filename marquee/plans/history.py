"""Popularity and descriptions over time, from the records that repeated fetches leave behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.columns import utc_day
from marquee.functions.json import to_json_keep_nulls
from marquee.operators.dedup import latest_per_key
from marquee.plans.marts import EXACT_POPULARITY
from marquee.plans.staging import PAYLOAD, TIE_FIELDS, movie_columns


def day_records(raw: DataFrame, fields: list[str]) -> DataFrame:
    """day, movie_id and the payload ``fields`` of each movie's newest successful fetch of each UTC day."""
    payload = F.col(PAYLOAD)
    fetched = raw.where(payload.isNotNull()).withColumn("of", F.struct(utc_day("ingested_at").alias("day"), "movie_id"))
    newest = latest_per_key(fetched, "of", "ingested_at", PAYLOAD, F.struct(*[payload[f].alias(f) for f in fields]),
                            F.xxhash64(*[payload[f] for f in TIE_FIELDS]))
    return newest.select("of.*", f"{PAYLOAD}.*")


def popularity_history(raw: DataFrame) -> DataFrame:
    """How popular each movie and each credited person was on every day with a successful fetch.

    A movie's row holds the values of that day's record. A person's popularity is the mean over
    all their credits in that day's records, repeats included; it is summed in decimal,
    so it doesn't depend on partitioning. Days without a fetch have no row. Both kinds of rows come
    from one pass: each record gives one row for itself and one for every credit.
    """
    records = day_records(raw, [*TIE_FIELDS, "credits"])
    credit = lambda c: F.struct(c["id"].alias("id"), c["popularity"].alias("popularity"))
    listed = [F.coalesce(F.transform(F.col(f"credits.{kind}"), credit), F.array()) for kind in ("cast", "crew")]
    people = F.filter(F.concat(*listed), lambda c: c["id"].isNotNull())
    own = F.struct(F.lit("movie").alias("entity"), F.col("movie_id").alias("id"), "popularity", "vote_average", "vote_count")
    persons = F.transform(people, lambda c: F.struct(
        F.lit("person").alias("entity"), c["id"].alias("id"), c["popularity"].alias("popularity"),
        F.lit(None).cast("double").alias("vote_average"), F.lit(None).cast("bigint").alias("vote_count")))
    rows = records.select("day", F.explode(F.concat(F.array(own), persons)).alias("e")).select("day", "e.*")
    mean = F.avg(F.col("popularity").cast(EXACT_POPULARITY)).cast("double")
    return rows.groupBy("day", "entity", F.col("id").alias("entity_id")).agg(
        F.when(F.col("entity") == "movie", F.max("popularity")).otherwise(mean).alias("popularity"),
        F.max("vote_average").alias("vote_average"), F.max("vote_count").alias("vote_count"))


#: What describes a movie, in the order of the movie dimension.
DESCRIPTION = ["imdb_id", "title", "original_title", "status", "release_date", "original_language", "overview", "tagline",
               "homepage", "belongs_to_collection", "backdrop_path", "poster_path"]


def description_history(raw: DataFrame) -> DataFrame:
    """Every version of each movie's description, with the time from which and until which it was valid.

    A successful fetch whose description differs from that of the fetch before starts a version;
    the last one has no end. Of several fetches at one instant one counts. Versions are told apart by
    hashes, so a movie's many fetches are put in order as narrow rows, and only
    those that start a version are read whole.
    """
    fetched = raw.where(F.col(PAYLOAD).isNotNull()).select(
        "movie_id", "ingested_at", F.struct(*[c.alias(f) for f, c in movie_columns(DESCRIPTION).items()]).alias("described"))
    fetched = fetched.withColumn("version", F.xxhash64(to_json_keep_nulls("described")))
    instants = fetched.groupBy("movie_id", "ingested_at").agg(F.min("version").alias("version"))
    in_order = Window.partitionBy("movie_id").orderBy("ingested_at")
    starts = (instants.withColumn("before", F.lag("version").over(in_order)).where(~F.col("version").eqNullSafe(F.col("before")))
              .withColumn("valid_to", F.lead("ingested_at").over(in_order)).drop("before"))
    key = ["movie_id", "ingested_at", "version"]
    versions = fetched.join(starts, key).groupBy(*key, "valid_to").agg(F.first("described").alias("described"))
    return versions.select("movie_id", "described.*", F.col("ingested_at").alias("valid_from"), "valid_to")
