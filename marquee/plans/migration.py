"""Compare the models of the older star schema with the current ones that replace them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import blank_to_null

#: entity: (older model, current model, key columns, compared attributes)
COMPARISONS = {
    "movies": ("legacy_movie_details_typed", "stg_movies", ["movie_id"], ["title", "release_date", "budget", "revenue"]),
    "people": ("legacy_people_typed", "dim_people", ["person_id"], ["name", "known_for_department"]),
    "companies": ("legacy_dim_companies", "dim_companies", ["company_id"], ["company_name"]),
    "cast": ("legacy_bridge_cast", "fct_cast", ["movie_id", "person_id"], ["character", "cast_order"]),
    "movie_genres": ("legacy_bridge_genres", "bridge_movies_genres", ["movie_id", "genre_id"], []),
    "movie_companies": ("legacy_bridge_companies", "bridge_movies_prod_companies", ["movie_id", "company_id"], []),
}
OUTCOMES = ["same", "changed", "only_older", "only_current"]


def compare_keys(older: DataFrame, current: DataFrame, keys: list[str], attributes: list[str]) -> DataFrame:
    """``keys`` and outcome: whether a key is on one side only, or has the same set of attribute values on both.

    Empty text equals null. Keys with a null part are left out, and repeated rows change nothing.
    """

    def side(frame: DataFrame, is_older: bool) -> DataFrame:
        text = {name for name, kind in frame.dtypes if kind == "string"}
        values = [blank_to_null(F.col(a)).alias(a) if a in text else F.col(a) for a in attributes]
        return frame.dropna(subset=keys).select(*keys, *values, F.lit(is_older).alias("is_older"))

    rows = side(older, True).unionByName(side(current, False))
    has = [F.bool_or("is_older").alias("older"), F.bool_or(~F.col("is_older")).alias("current")]
    combinations = rows.groupBy(*keys, *attributes).agg(*has)
    found = combinations.groupBy(*keys).agg(
        F.bool_or("older").alias("older"), F.bool_or("current").alias("current"),
        F.bool_and(F.col("older") & F.col("current")).alias("same"))
    outcome = F.when(F.col("same"), "same").when(~F.col("current"), "only_older").when(~F.col("older"), "only_current")
    return found.select(*keys, outcome.otherwise("changed").alias("outcome"))


def migration_check(spark: SparkSession, models: dict[str, DataFrame], folder: str) -> DataFrame:
    """entity and the number of keys per outcome; the keys that are not the same are written to ``folder``/entity."""
    counts = []
    for entity, (older, current, keys, attributes) in COMPARISONS.items():
        seen = Observation()
        found = compare_keys(models[older], models[current], keys, attributes).observe(
            seen, *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES])
        found.where("outcome <> 'same'").write.mode("overwrite").parquet(f"{folder}/{entity}")
        counts.append((entity, *[seen.get[o] for o in OUTCOMES]))
    return spark.createDataFrame(counts, "entity string, " + ", ".join(f"{o} bigint" for o in OUTCOMES))
