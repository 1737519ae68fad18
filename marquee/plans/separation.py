"""How many shared movies lie between one person and everybody else."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources import sinks


def most_credited(links: DataFrame) -> int | None:
    """The person in the most movies of ``links`` (movie_id, person_id, each pair once); ties go to the smallest id."""
    best = links.groupBy("person_id").count().orderBy(F.desc("count"), "person_id").first()
    return best["person_id"] if best else None


def degrees_of_separation(credits: DataFrame, names: DataFrame, folder: str, person_id: int | None = None) -> DataFrame:
    """person_id, name and degrees, the fewest links from the start, for everyone who can be reached.

    Two people are linked by a credit in the same movie. Each step goes from the people found
    last to their movies, and from these to their casts and crews, so the pairs within a movie are never
    listed and a huge cast costs one row per person. Every step is written under ``folder``, which keeps
    plans short and lost executors cheap. ``names`` holds person_id and name. The
    start is the most credited person unless given; one without credits reaches nobody.
    """
    spark = credits.sparkSession

    def kept(frame: DataFrame, name: str) -> tuple[DataFrame, int]:
        count = sinks.write_table(frame, f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}"), count

    links, _ = kept(credits.select("movie_id", "person_id").dropna().distinct(), "links")
    start = most_credited(links) if person_id is None else person_id
    newest, count = kept(links.where(F.col("person_id") == start).select("person_id").distinct(), "degree-0")
    reached, degree = newest.withColumn("degrees", F.lit(0)), 0
    while count:
        degree += 1
        movies = links.join(newest, "person_id", "left_semi").select("movie_id").distinct()
        people = links.join(movies, "movie_id", "left_semi").select("person_id").distinct()
        newest, count = kept(people.join(reached, "person_id", "left_anti"), f"degree-{degree}")
        reached = reached.unionByName(newest.withColumn("degrees", F.lit(degree)))
    return reached.join(names.select("person_id", "name"), "person_id", "left").select("person_id", "name", "degrees")
