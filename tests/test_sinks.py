"""Exact round trips through the written formats."""

import datetime as dt
import json
import tempfile

from marquee.sources import seeds


def test_code_lists_written_and_read_back(spark):
    at = dt.datetime(2025, 1, 1)
    later = dt.datetime(2025, 2, 1)
    responses = spark.createDataFrame([
        ("genres", at, json.dumps({"genres": [{"id": 1, "name": "Old"}]})),
        ("genres", later, json.dumps({"genres": [{"id": 28, "name": "Action"}, {"id": 35, "name": 'Say "hi"'}]})),
        ("countries", at, json.dumps([{"iso_3166_1": "NA", "english_name": "Namibia", "native_name": ""},
                                      {"iso_3166_1": "JP", "english_name": "Japan", "native_name": "日本"}])),
        ("languages", at, json.dumps([{"iso_639_1": "en", "english_name": "English", "name": " English "}])),
    ], "list_name STRING, fetched_at TIMESTAMP, body STRING")
    folder = tempfile.mkdtemp(prefix="seeds-test-")
    entries = sorted(map(tuple, seeds.refresh_code_lists(responses, folder).collect()), key=repr)
    assert entries == sorted([
        ("genres", "28", "Action", None), ("genres", "35", 'Say "hi"', None),
        ("countries", "NA", "Namibia", ""), ("countries", "JP", "Japan", "日本"),
        ("languages", "en", "English", " English "),
    ], key=repr)
    genres = sorted(map(tuple, seeds.read_seed(spark, f"{folder}/genres", "genres").collect()))
    assert genres == [(28, "Action"), (35, 'Say "hi"')]
    countries = {r[0]: r for r in seeds.read_seed(spark, f"{folder}/countries", "countries").collect()}
    assert countries["NA"]["english_name"] == "Namibia" and countries["JP"]["native_name"] == "日本"
    languages = seeds.read_seed(spark, f"{folder}/languages", "languages").first()
    assert languages["name"] == " English "
    text = open(next(__import__("glob").iglob(f"{folder}/genres/*.csv")), encoding="utf-8").read()
    assert text.splitlines()[0] == '"id","name"' and '"Say ""hi"""' in text
