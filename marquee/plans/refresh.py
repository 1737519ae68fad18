"""The end-to-end catalog refresh.

Steps, each a Spark job over the previous step's written output:

1. land discovered titles by release year;
2. fetch details for every landed id: a left join to the newest landed
   payload per movie, wrapped in envelopes stamped with the run time
   (a miss leaves a failed lookup with a null payload);
3. write the code-list seed files from the newest responses and read them
   back typed;
4. rebuild the star schema from the fetched envelopes;
5. run the quality suite over the models and the written marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.plans import build, marts, quality, staging
from marquee.sources import landing, seeds
from marquee.sources.tables import read_discovered_ids, read_raw_details


def fetch_details(spark: SparkSession, landed_path: str, payload_source: DataFrame, at) -> DataFrame:
    """Envelopes for every landed id from the newest payload per movie; misses are failed lookups."""
    ids = read_discovered_ids(spark, landed_path)
    payloads = staging.latest_movie_records(payload_source).select("movie_id", "payload_json")
    return landing.wrap_envelope(landing.attach_details(ids, payloads), at)


def _write_counted(df: DataFrame, write) -> int:
    observed = Observation()
    write(df.observe(observed, F.count(F.lit(1)).alias("rows")))
    return int(observed.get["rows"])


def catalog_refresh(spark: SparkSession, pages: DataFrame, payload_source: DataFrame, responses: DataFrame,
                    folder: str, at=None) -> DataFrame:
    """Run the whole refresh under ``folder``; one summary row of counts and the suite outcome.

    ``at`` stamps the fetched envelopes; by default it is the newest page
    fetch time, so reruns over the same landed pages agree.
    """
    folder = folder.rstrip("/")
    landed_path, raw_path = f"{folder}/landing", f"{folder}/raw"
    titles = _write_counted(landing.discover_titles(pages), lambda df: landing.write_by_year(df, landed_path))
    if at is None:
        at = pages.agg(F.max("fetched_at")).first()[0]
    envelopes = _write_counted(fetch_details(spark, landed_path, payload_source, at),
                               lambda df: landing.write_raw_details(df, raw_path))
    seeds.refresh_code_lists(responses, f"{folder}/seeds")
    code_lists = {name: seeds.read_seed(spark, f"{folder}/seeds/{name}", name) for name in seeds.SEED_COLUMNS}
    raw = read_raw_details(spark, raw_path)
    counts, report = build.build_and_check(spark, raw, code_lists, f"{folder}/star", f"{folder}/models")
    counts = {name: counts[name] for name in marts.MART_NAMES}
    outcome = quality.suite_outcome(report).first()
    return spark.createDataFrame(
        [(titles, envelopes, len(counts), sum(counts.values()), int(outcome["checks"]), int(outcome["passed"]),
          int(outcome["warned"]), int(outcome["errored"]), outcome["status"])],
        "landed_titles BIGINT, fetched_records BIGINT, marts BIGINT, mart_rows BIGINT, checks BIGINT, "
        "passed BIGINT, warned BIGINT, errored BIGINT, status STRING",
    )
