"""Search titles by a stored index from short pieces of text to the movies whose titles hold them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources import sinks

#: Longer searches are looked up by all their pieces of this length, shorter ones as they are.
PIECE = 3


def fold(text: Column) -> Column:
    """Text in which letters that differ only in case are the same, the final sigma and the dotted I included."""
    return F.translate(F.lower(F.upper(F.lower(text))), "ς̇", "σ")


def pieces(text: Column, length: Column | int) -> Column:
    """All substrings of a length."""
    length = F.lit(length) if isinstance(length, int) else length
    last = F.length(text) - length + 1
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), last), lambda k: F.substring(text, k, length))).otherwise(F.array().cast("array<string>"))


def write_index(movies: DataFrame, folder: str) -> None:
    """Write the titles (movie_id, title, original_title), and the index ordered by piece so that a search reads few of its blocks."""
    titles = [F.coalesce(fold(F.col(c)), F.lit("")) for c in ("title", "original_title")]
    held = F.array_distinct(F.concat(*[pieces(t, n) for t in titles for n in range(1, PIECE + 1)]))
    index = movies.select(F.explode(held).alias("piece"), "movie_id")
    sinks.write_tables({
        "titles": movies.select("movie_id", "title", "original_title"),
        # By movie too: a piece that most titles hold is spread over several files.
        "pieces": index.repartitionByRange("piece", "movie_id").sortWithinPartitions("piece", "movie_id"),
    }, folder)


def search(spark: SparkSession, folder: str, searches: list[str | None]) -> DataFrame:
    """search, movie_id, title, original_title: every movie one of whose titles contains a search, ignoring case.

    No character of a search has a special meaning. Null and empty searches find nothing. The
    index gives the movies that hold all pieces of a search; only their titles are read and compared.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches) if s], "search string")
    folded = fold(F.col("search"))
    asked = asked.select("search", F.array_distinct(pieces(folded, F.least(F.length(folded), F.lit(PIECE)))).alias("wanted")).where("wanted[0] <> ''")
    rows = asked.select("search", F.size("wanted").alias("needed"), F.explode("wanted").alias("piece"))
    known = [r["piece"] for r in rows.select("piece").distinct().collect()]  # as many as the searches have letters
    found = spark.read.parquet(f"{folder}/pieces").where(F.col("piece").isin(known)).join(rows, "piece")
    movies = found.groupBy("search", "needed", "movie_id").agg(F.count("*").alias("held")).where("held = needed")
    # Quoted, so every character stands for itself.
    pattern = F.concat(F.lit(r"(?iu)\Q"), F.replace("search", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    matches = F.coalesce(F.rlike("title", pattern), F.lit(False)) | F.coalesce(F.rlike("original_title", pattern), F.lit(False))
    return spark.read.parquet(f"{folder}/titles").join(movies, "movie_id").where(matches).select("search", "movie_id", "title", "original_title")
