"""Corpus queries over whole tables against plain versions of the same rules."""

import re

import pytest

from carelake.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_near_duplicate_groups_equal_all_pairs(spark, data_dir, folder):
    src = f"{data_dir}/{folder}"
    docs = [(r["doc_id"], WORD.findall(lower(r["text"]))) for r in
            spark.read.parquet(f"{src}/documents.parquet").select("doc_id", "text").collect()]
    sets = [(i, {tuple(ws[k:k + 4]) for k in range(max(1, len(ws) - 3))} if ws else set()) for i, ws in docs]
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b in range(a):
            y = sets[b][1]
            if x and y and 100 * min(len(x), len(y)) >= 85 * max(len(x), len(y)):
                both = len(x & y)
                if 100 * both >= 85 * (len(x) + len(y) - both) and group[a] != group[b]:
                    old, new = group[a], group[b]
                    group = [new if g == old else g for g in group]
    smallest = {}
    for (i, _), g in zip(sets, group):
        if i is not None:
            smallest[g] = min(i, smallest.get(g, i))
    want = [(i, len(x), smallest.get(g)) for (i, x), g in zip(sets, group)]
    assert sorted(map(tuple, queries.near_duplicate_groups(spark, src).collect()), key=str) == sorted(want, key=str)
