"""Small operators: JSON field extraction, padded union, catalog tables, views."""

from marquee.functions.json import extract_json_fields, parse_json_columns, serialize_nested
from marquee.operators.sets import union_padded


def test_extract_json_fields_casts_text_values(spark):
    df = spark.createDataFrame([('{"id": "42", "name": "A"}',), ('{"id": 7}',), (None,)], "j STRING")
    got = [tuple(r) for r in extract_json_fields(df, "j", {"id": "bigint", "name": "string"})
           .select("id", "name").collect()]
    assert got == [(42, "A"), (7, None), (None, None)]


def test_json_round_trip_keeps_null_fields(spark):
    df = spark.createDataFrame([([(1, None)],)], "g ARRAY<STRUCT<id: BIGINT, name: STRING>>")
    text = serialize_nested(df, ["g"]).first()["g"]
    assert '"name":null' in text
    back = parse_json_columns(serialize_nested(df, ["g"]), {"g": "ARRAY<STRUCT<id: BIGINT, name: STRING>>"})
    assert back.first()["g"][0]["id"] == 1 and back.first()["g"][0]["name"] is None


def test_union_padded_fills_missing_columns_with_nulls(spark):
    a = spark.createDataFrame([(1, "x")], "k BIGINT, character STRING")
    b = spark.createDataFrame([(2, "Director")], "k BIGINT, job STRING")
    got = sorted(tuple(r) for r in union_padded(a, b).select("k", "character", "job").collect())
    assert got == [(1, "x", None), (2, None, "Director")]
