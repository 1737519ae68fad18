"""Discovery landing on built pages, and year-by-year replacement on disk."""

import datetime as dt
import tempfile

from marquee import jobs
from marquee import schemas
from marquee.sources import landing


def result(i, date="2010-05-01", votes=500, adult=False):
    return (i, f"T{i}", f"T{i}", "en", "o", date, [1], adult, 1.0, 7.0, votes)


def pages_frame(spark, rows):
    at = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(run, year, page, total, at, res) for run, year, page, total, res in rows],
                                 schemas.DISCOVER_PAGES)


def titles(spark, rows, **kw):
    return sorted((r["release_year"], r["run_id"], r["id"]) for r in
                  landing.discover_titles(pages_frame(spark, rows), **kw).collect())


def test_page_limits_and_validity(spark):
    rows = [
        (1, 2010, 1, 2, [result(1)]),
        (1, 2010, 2, 2, [result(2), result(2)]),      # a title shown twice stays twice
        (1, 2010, 3, 2, [result(3)]),                 # past page 1's total
        (1, 2011, 1, None, [result(4)]),              # null total means one page
        (1, 2011, 2, None, [result(5)]),
        (1, 2012, 1, 5, []),                          # empty page 1 drops the year
        (1, 2012, 2, 5, [result(6)]),
        (1, 2013, 2, 5, [result(7)]),                 # no page 1 at all
        (1, 2014, 1, 9999, [result(8)]),
        (1, 2014, 501, 9999, [result(9)]),            # beyond the 500-page cap
        (1, 2014, 2, 9999, None),                     # null results add nothing
    ]
    assert titles(spark, rows) == [(2010, 1, 1), (2010, 1, 2), (2010, 1, 2), (2011, 1, 4), (2014, 1, 8)]


def test_filter_and_repeated_page_rows(spark):
    rows = [
        (1, 2010, 1, 1, [result(1), result(2, votes=99), result(3, adult=True), result(4, date="1999-12-31"),
                         result(5, date=None), result(6, date="2025-12-31"), result(7, votes=None)]),
        (1, 2010, 1, 1, [result(1), result(2, votes=99), result(3, adult=True), result(4, date="1999-12-31"),
                         result(5, date=None), result(6, date="2025-12-31"), result(7, votes=None)]),
    ]
    assert titles(spark, rows) == [(2010, 1, 1), (2010, 1, 6)]


def test_newest_run_with_rows_replaces_a_year(spark):
    rows = [
        (1, 2010, 1, 1, [result(1)]),
        (2, 2010, 1, 1, [result(2)]),
        (3, 2010, 1, 1, [result(3, votes=1)]),        # newest run keeps nothing for the year
        (1, 2011, 1, 1, [result(4)]),
    ]
    assert titles(spark, rows) == [(2010, 2, 2), (2011, 1, 4)]


def test_landed_counts_has_total_row(spark):
    df = landing.discover_titles(pages_frame(spark, [(1, 2010, 1, 1, [result(1), result(2)]),
                                                     (1, 2011, 1, 1, [result(3)])]))
    got = sorted(((r["release_year"] or 0), r["rows"]) for r in landing.landed_counts(df).collect())
    assert got == [(0, 3), (2010, 2), (2011, 1)]


def test_rewriting_a_year_leaves_other_years(spark):
    folder = tempfile.mkdtemp(prefix="landing-test-") + "/titles"
    first = landing.discover_titles(pages_frame(spark, [(1, 2010, 1, 1, [result(1)]),
                                                        (1, 2011, 1, 1, [result(2)])]))
    landing.write_by_year(first, folder)
    second = landing.discover_titles(pages_frame(spark, [(2, 2011, 1, 1, [result(3), result(4)])]))
    landing.write_by_year(second, folder)
    back = sorted((r["release_year"], r["run_id"], r["id"]) for r in
                  landing.read_landed_titles(spark, folder).collect())
    assert back == [(2010, 1, 1), (2011, 2, 3), (2011, 2, 4)]


def test_attach_details_keeps_misses_and_repeats(spark):
    ids = spark.createDataFrame([(1,), (1,), (2,)], "id BIGINT")
    payloads = spark.createDataFrame([(1, ("A",))], "movie_id BIGINT, payload_json STRUCT<title: STRING>")
    at = dt.datetime(2025, 1, 2)
    got = landing.wrap_envelope(landing.attach_details(ids, payloads), at).collect()
    assert sorted((r["movie_id"], r["payload_json"] is None, r["ingested_at"]) for r in got) == [
        (1, False, at), (1, False, at), (2, True, at)]


def test_a_narrow_call_after_a_wide_one_returns_its_own_years(spark, sf001):
    wide = jobs.discover_titles(spark, sf001).count()
    narrow = jobs.discover_titles(spark, sf001, start_year=2015, end_year=2016)
    years = {row.release_year for row in narrow.select("release_year").distinct().collect()}
    assert years <= {2015, 2016} and 0 < narrow.count() < wide
