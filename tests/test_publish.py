"""The quality gate: a clean catalog is published, a failing one keeps the previous marts."""

import datetime as dt
import json
import os
import tempfile

from marquee import schemas
from marquee.plans import publish


def envelope(movie_id, title, credit_ids, at):
    # A made-up catalog record for the test, shaped like a fetched payload.
    cast = [{"credit_id": c, "id": 100 + i, "name": f"P{i}", "original_name": f"P{i}", "gender": 2,
             "known_for_department": "Acting", "popularity": 1.5, "character": "Hero", "order": i}
            for i, c in enumerate(credit_ids)]
    crew = [{"credit_id": f"crew-{movie_id}", "id": 900, "name": "D", "original_name": "D", "gender": 1,
             "known_for_department": "Directing", "popularity": 2.0, "job": "Director", "department": "Directing"}]
    payload = {
        "imdb_id": f"tt{movie_id}", "title": title, "original_title": title, "status": "Released",
        "release_date": "2010-01-01", "original_language": "en", "adult": False, "video": False,
        "revenue": 10, "budget": 5, "runtime": 90, "popularity": 3.0, "vote_average": 7.0, "vote_count": 200,
        "genres": [{"id": 18, "name": "Drama"}], "origin_country": ["US"],
        "production_companies": [{"id": 1, "name": "Studio", "origin_country": "US", "logo_path": "/s.png"}],
        "credits": {"cast": cast, "crew": crew},
    }
    return {"movie_id": movie_id, "payload_json": payload, "ingested_at": at}


def raw_frame(spark, records):
    folder = tempfile.mkdtemp(prefix="publish-raw-")
    with open(os.path.join(folder, "part.json"), "w", encoding="utf-8") as out:
        for r in records:
            out.write(json.dumps(r) + "\n")
    return spark.read.schema(schemas.MOVIE_DETAILS_RAW).json(folder)


def code_lists(spark):
    return {
        "genres": spark.createDataFrame([(18, "Drama")], schemas.GENRE_CODES),
        "countries": spark.createDataFrame([("US", "United States", "")], schemas.COUNTRY_CODES),
        "languages": spark.createDataFrame([("en", "English", "English")], schemas.LANGUAGE_CODES),
    }


def test_publishes_clean_and_keeps_previous_on_errors(spark):
    folder = tempfile.mkdtemp(prefix="publish-")
    at = "2025-01-01T00:00:00Z"
    clean = raw_frame(spark, [envelope(1, "One", ["c1", "c2"], at), envelope(2, "Two", ["c3"], at)])
    first = publish.gated_publish(spark, clean, code_lists(spark), folder, version="v1").first()
    assert first["published"] and first["errored"] == 0 and first["checks"] == 103
    assert first["current_version"] == "v1"
    # A repeated credit id and a missing title are error-severity failures.
    dirty = raw_frame(spark, [envelope(1, None, ["c1", "c1"], at), envelope(2, "Two", ["c3"], at)])
    second = publish.gated_publish(spark, dirty, code_lists(spark), folder, version="v2").first()
    assert not second["published"] and second["errored"] > 0
    assert second["current_version"] == "v1"
    marts = publish.read_published(spark, folder)
    assert marts["dim_movies"].count() == 2
    assert {r["title"] for r in marts["dim_movies"].collect()} == {"One", "Two"}
    assert dt.date(2010, 1, 1) == marts["dim_movies"].first()["release_date"]
