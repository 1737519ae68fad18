"""Readers for the landed tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one landed Parquet table with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw_details(spark: SparkSession, path: str, fields: list[str] | None = None) -> DataFrame:
    """Scan raw detail envelopes (a file, folder or glob) in place.

    ``fields`` narrows the payload to the fields a job reads, so no other
    payload column is read from storage.
    """
    return spark.read.schema(schemas.raw_details(fields)).parquet(path)


def read_discovered_ids(spark: SparkSession, path: str) -> DataFrame:
    """Only the ``id`` of every landed discovered title; repeats stay.

    Fails when the folder holds no files, as a details fetch has nothing to do then.
    """
    return spark.read.schema(f"id BIGINT, release_year INT").parquet(path).select("id")


class Tables:
    """Lazy access to the landed tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLE_SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)

    def raw_details(self, fields: list[str] | None = None) -> DataFrame:
        """The raw envelope with its payload narrowed to ``fields``."""
        return read_raw_details(self.spark, table_path(self.data_dir, "movie_details_raw"), fields)

    def code_lists(self) -> dict[str, DataFrame]:
        return {
            "genres": self.genre_codes,
            "countries": self.country_codes,
            "languages": self.language_codes,
        }


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A table registered in the session catalog (for example a raw table loaded by another job)."""
    return spark.table(name)
