"""How many different people worked on the movies of any span of years, from one stored summary per year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.sources import sinks

#: 2**14 registers a sketch: a standard error of 0.8 percent, in 16 KB a year.
SKETCH_SIZE = 14


def write_year_summaries(credits: DataFrame, path: str) -> None:
    """Write release_year and a mergeable sketch of the people credited in that year's movies."""
    known = credits.where("person_id IS NOT NULL AND release_date IS NOT NULL")
    sinks.write_table(known.groupBy(F.year("release_date").alias("release_year")).agg(
        F.hll_sketch_agg("person_id", F.lit(SKETCH_SIZE)).alias("people")), path)


def people_by_span(spark: SparkSession, path: str) -> DataFrame:
    """from_year, to_year and the estimated number of different people, for every span of two stored years.

    Each span adds one year's sketch to that of the span before it, so no span is merged from scratch.
    """
    summaries = spark.read.parquet(path)
    years = F.array(*[F.lit(r["release_year"]) for r in summaries.select("release_year").collect()]).cast("array<int>")  # the calendar bounds them
    reaching = summaries.withColumn("from_year", F.explode(F.filter(years, lambda y: y <= F.col("release_year"))))
    so_far = F.hll_union_agg("people").over(Window.partitionBy("from_year").orderBy("release_year"))
    return reaching.select("from_year", F.col("release_year").alias("to_year"), F.hll_sketch_estimate(so_far).cast("double").alias("people"))
