import hashlib
import hmac
import re

import pytest

from carelake import queries as q
from carelake.plans.release import RELEASE_COLUMNS

SECRET = b"a secret made up for the test"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_release_keeps_order_and_hides_people(spark, data_dir, tmp_path, folder):
    src = f"{data_dir}/{folder}"
    got = q.research_release(spark, src, str(tmp_path), SECRET)
    assert tuple(got.columns) == RELEASE_COLUMNS
    rows = {(r["patient_token"], r["seq"]): r for r in got.collect()}
    events = q.patient_timeline(spark, src).collect()
    assert len(rows) == len(events) == got.count()
    first = {}
    for e in events:
        first[e["patient_id"]] = min(e["event_date"], first.get(e["patient_id"], e["event_date"]))
    notes = {r["note_id"]: r["predicted_category"] for r in q.classified_notes(spark, src).collect()}
    people = {}
    for p in q.unify_patients(spark, src).collect():
        people.setdefault(p["patient_id"], []).append(p["sex"])
    for e in events:
        r = rows[hmac.new(SECRET, e["patient_id"].encode(), hashlib.sha256).hexdigest(), e["seq"]]
        assert (r["source"], r["day"]) == (e["source"], (e["event_date"] - first[e["patient_id"]]).days)
        assert r["code"] == (notes[e["record_id"]] if e["source"] == "clinical_notes" else e["code"])
        sexes = people.get(e["patient_id"], [])
        assert r["sex"] == (sexes[0] if len(sexes) == 1 else None)
    text = "".join(str(tuple(r)) for r in rows.values())
    assert not re.search(r"\bP[ABG]\d|\d{4}-\d\d-\d\d", text)
    links = spark.read.parquet(f"{tmp_path}/restricted/patient_tokens").collect()
    assert {r["patient_id"] for r in links} == set(first) and len(links) == len(first)


def test_new_secrets_give_new_tokens(spark, data_dir, tmp_path):
    a, b = (q.research_release(spark, f"{data_dir}/sf0.001", str(tmp_path / n)).select("patient_token").distinct() for n in "ab")
    assert a.intersect(b).count() == 0 < a.count()
    with pytest.raises(ValueError, match="secret"):
        q.research_release(spark, f"{data_dir}/sf0.001", str(tmp_path / "c"), b"short")
