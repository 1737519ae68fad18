"""The incremental refresh leaves the marts that a full rebuild gives."""

import datetime
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.plans import incremental, marts
from marquee.sources.tables import Tables
from tests.compare import as_multiset


def rows(frame, drop=()):
    return Counter(map(repr, as_multiset(frame.drop(*drop).collect())))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refresh_equals_a_full_rebuild_and_reports_each_change(spark, data_root, tmp_path, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    t = Tables(spark, data_dir)
    raw, late = t.movie_details_raw, F.col("ingested_at") >= F.lit(datetime.datetime(2025, 7, 1, tzinfo=datetime.timezone.utc))
    incremental.publish_star(spark, raw.where(~late), t.code_lists(), str(tmp_path))
    before = {name: rows(frame, incremental.NOT_COMPARED.get(name, ())) for name, frame in incremental.current(spark, str(tmp_path)).items()}
    report = {r.mart: (r.added, r.removed, r.unchanged) for r in incremental.refresh_star(spark, raw, raw.where(late), str(tmp_path)).collect()}

    found = incremental.current(spark, str(tmp_path))
    for name, frame in marts.build_star(raw, t.code_lists()).items():
        assert rows(found[name]) == rows(frame), name
        after = rows(frame, incremental.NOT_COMPARED.get(name, ()))
        both = (before[name] & after).total()
        assert report[name] == (after.total() - both, before[name].total() - both, both), name
    assert sum(added for added, _, _ in report.values()) > 0

    files = sorted(os.listdir(tmp_path / "versions"))
    again = incremental.refresh_star(spark, raw, raw.where(late), str(tmp_path)).collect()
    assert all(r.added == r.removed == 0 and r.unchanged == sum(report[r.mart][::2]) for r in again)
    assert sorted(os.listdir(tmp_path / "versions")) == files


def test_no_later_records_change_nothing(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    raw = t.movie_details_raw.limit(20)
    incremental.publish_star(spark, raw, t.code_lists(), str(tmp_path))
    assert all(r.added == r.removed == 0 for r in incremental.refresh_star(spark, raw, raw.limit(0), str(tmp_path)).collect())
