"""As-of readings and version chains against plain loops, with one patient holding most rows."""

import datetime
import random

from carelake.operators import versions
from carelake.operators.asof import nearest_readings
from carelake.operators.versions import version_chain

DAY = datetime.date(2024, 1, 1)


def test_nearest_readings_equal_a_plain_search(spark):
    rng = random.Random(1)

    def patient():
        return rng.choice(["hot"] * 8 + ["a", "b", None])

    def day():
        return None if rng.random() < .05 else DAY + datetime.timedelta(rng.randrange(30))
    readings = [(patient(), day(), None if rng.random() < .1 else float(i), None if rng.random() < .2 else f"r{rng.randrange(99)}-{i}")
                for i in range(400)]
    events = [(patient(), day(), i) for i in range(80)]
    got = nearest_readings(spark.createDataFrame(events, "p string, day date, event int"),
                           spark.createDataFrame(readings, "p string, day date, value double, id string"), ["p"], "day", "value", "id")
    want = {}
    for p, when, i in events:
        if when is None:
            continue
        mine = sorted(((d, r is None, r or "", v) for q, d, v, r in readings if q == p and d is not None and v is not None), key=lambda x: x[:3])
        before, after = [x[3] for x in mine if x[0] < when], [x[3] for x in mine if x[0] > when]
        want[i] = (before[-1:] or [None])[0], (after[:1] or [None])[0]
    # Rows without a reading id have no order among themselves on one day.
    loose = {v for _, _, v, r in readings if r is None}
    rows = {r["event"]: (r["before"], r["after"]) for r in got.collect()}
    assert rows.keys() == want.keys()
    assert all(a == b or {a, b} <= loose for i in rows for a, b in zip(rows[i], want[i]))


def test_version_chain_over_many_stretches(spark, monkeypatch):
    monkeypatch.setattr(versions, "_ROWS_PER_STRETCH", 7)
    rng = random.Random(2)
    rows = [(rng.choice(["hot"] * 9 + ["b", "c"]), rng.choice(["x", "y", None]), rng.choice([1, 1, 1, None]), ("f1" if i < 150 else "f2", 0, i % 150))
            for i in range(300)]
    df = spark.createDataFrame(rows, "k string, a string, b int, _arrival struct<file: string, block: long, pos: long>")
    want, last, number = [], {}, {}
    for k, a, b, _ in rows:
        old = last.get(k)
        changed = [] if old is None else [n for n, x, y in (("a", old[0], a), ("b", old[1], b)) if x != y]
        if old is None or changed:
            number[k] = number.get(k, 0) + 1
            want.append((k, a, b, number[k], changed))
        last[k] = (a, b)
    got = version_chain(df, ["k"], ["b", "a"]).collect()
    assert sorted((r["k"], r["version"], str((r["a"], r["b"], r["changed_columns"]))) for r in got) == sorted(
        (k, n, str((a, b, c))) for k, a, b, n, c in want)
    assert {(r["k"], r["version"]) for r in got if r["is_current"]} == set(number.items())
