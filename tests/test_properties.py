"""Property tests of row-local expressions against plain Python versions."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions.columns import clean_country_code
from marquee.operators.dedup import first_per_key_in_array

keys = st.one_of(st.none(), st.integers(min_value=0, max_value=4))
entries = st.lists(st.tuples(keys, st.text(alphabet="abc", max_size=2)), max_size=8)


def python_firsts(entries):
    seen, out = [], []
    for key, name in entries:
        if key not in seen:
            seen.append(key)
            out.append((key, name))
    return out


@settings(max_examples=25, deadline=None)
@given(st.lists(entries, min_size=1, max_size=5))
def test_first_per_key_matches_python(spark, arrays):
    df = spark.createDataFrame([(i, a) for i, a in enumerate(arrays)],
                               "row INT, arr ARRAY<STRUCT<id: BIGINT, name: STRING>>")
    got = {r["row"]: [(e["id"], e["name"]) for e in r["x"]] for r in
           df.select("row", first_per_key_in_array(F.col("arr"), "id").alias("x")).collect()}
    assert got == {i: python_firsts(a) for i, a in enumerate(arrays)}


def python_clean(code):
    if code is None or code in ("", " "):
        return None
    return code[:2].upper()


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" aBcé", max_size=4)), min_size=1, max_size=10))
def test_clean_country_code_matches_python(spark, codes):
    df = spark.createDataFrame([(c,) for c in codes], "c STRING")
    assert [r[0] for r in df.select(clean_country_code("c")).collect()] == [python_clean(c) for c in codes]
