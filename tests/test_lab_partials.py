"""Statistics kept up to date from partial results equal a full pass."""

import tempfile

import pytest
from pyspark.sql import functions as F

from carelake import queries as q
from carelake.plans import lab_partials, lake
from carelake.sources.tables import read_lab_ranges, read_raw


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_statistics_after_merges_equal_a_full_pass(spark, data_dir, folder, monkeypatch):
    src = f"{data_dir}/{folder}"
    raw, ranges = read_raw(spark, src, "lab_results"), read_lab_ranges(spark, src)
    n, pos = raw.count(), F.col("_arrival.pos")
    path = tempfile.mkdtemp(prefix="merge-") + "/labs"
    read, opened = lab_partials.load_rows, []
    monkeypatch.setattr(lab_partials, "load_rows", lambda spark, path, load: opened.append(load) or read(spark, path, load))
    lake.initial_load(raw.where(pos < n // 2), path)
    before = rows(lab_partials.refreshed_lab_statistics(spark, path, ranges))
    first = set(opened)
    opened.clear()
    lake.merge_into_refined(spark, raw.where(pos >= n // 2), path)
    after = rows(lab_partials.refreshed_lab_statistics(spark, path, ranges))
    assert len(first) == len(set(opened)) == 1 and first.isdisjoint(opened)
    assert before != after == rows(q.lab_statistics(spark, src))
    opened.clear()
    assert rows(lab_partials.refreshed_lab_statistics(spark, path, ranges)) == after and opened == []
