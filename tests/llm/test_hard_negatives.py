import math
import random

import numpy as np
import pytest

from carelake.llm import hard_negatives
from carelake.llm.hard_negatives import MultiIndex, best_negatives, learn_codebooks, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def plain(rows, anchors, count=5):
    """All scores of all rows, sorted."""
    sound = {i: (np.array([math.floor(x * 256) for x in v], dtype=object), y) for i, v, y, _ in rows
             if v is not None and y is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for a in anchors:
        if a not in sound:
            continue
        va, ya = sound[a]
        scored = sorted((-int(va.dot(v)), i, y) for i, (v, y) in sound.items() if i != a)
        for s, p, _ in [x for x in scored if x[2] == ya][:count]:
            window = [x for x in scored if x[2] != ya and -80 * s <= -100 * x[0] <= -100 * s][:count]
            out |= {(a, p, k + 1, i, -s, -t) for k, (t, i, _) in enumerate(window)}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    out = [(2**55 + i, [x + rng.gauss(0, .2) for x in centres[i % 5]], (i % 5 if i % 9 else (i + 1) % 5), "") for i in range(700)]
    out += [(i, centres[0], i % 2, "repeated vector") for i in range(60)]
    return out + [(100, None, 1, ""), (101, [1.0, None] * 3, 1, ""), (102, [float("nan")] * 6, 1, ""), (103, [1.0] * 6, None, ""),
                  (104, [float("inf")] * 6, 2, ""), (105, [0.0] * 6, 2, "")]


def test_equals_scoring_all_rows(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "BATCH_ANCHORS", 20)
    df = spark.createDataFrame(rows, SCHEMA)
    anchors = [r[0] for r in rows if r[0] % 20 == 0]
    got = mine_hard_negatives(df, df.where("vec_id % 20 = 0"))
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert set(map(tuple, got.collect())) == plain(rows, anchors)


def test_every_block_is_searched_when_groups_lie_in_many_partitions(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "BATCH_ANCHORS", 20)
    df = spark.createDataFrame(rows, SCHEMA)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        got = set(map(tuple, mine_hard_negatives(df, df.where("vec_id % 20 = 0")).collect()))
    finally:
        spark.conf.set(setting, before)
    assert got == plain(rows, [r[0] for r in rows if r[0] % 20 == 0])


def test_scores_near_the_limit_of_64_bits(spark):
    rng = random.Random(5)
    rows = [(i, [3e6 + rng.gauss(0, 3e5) for _ in range(8)], i % 3, "") for i in range(60)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = set(map(tuple, mine_hard_negatives(df, df.where("vec_id % 20 = 0")).collect()))
    assert got and got == plain(rows, [0, 20, 40])


def test_stops_before_all_cells_are_seen():
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 100, (8, 8))
    vectors = np.floor(np.repeat(centres, 500, axis=0) + rng.normal(0, 1, (4000, 8))).astype(np.int64)
    index = MultiIndex(np.arange(4000), np.arange(4000) % 3, vectors, learn_codebooks(vectors))
    seen = []
    visit = index.visit
    index.visit = lambda anchor: (seen.append(len(step[0])) or step for step in visit(anchor))
    found = best_negatives(index, 0, vectors[0], [int(vectors[0] @ vectors[3])], 80, 5)
    assert len(found[0]) == 5 and sum(seen) < 2000


def test_no_rows_or_no_anchors(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    assert mine_hard_negatives(df.where("false"), df.where("false")).count() == 0
    assert mine_hard_negatives(df, df.where("false")).count() == 0
