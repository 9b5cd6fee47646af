"""Corpus operators against plain versions of the same rules, on small made-up texts."""

import base64
import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carelake.llm import (
    bpe,
    compression_classifier,
    fingerprints,
    language_id,
    line_dedup,
    mixing,
    near_duplicates,
    ordering,
    quality_rules,
    repeated_passages,
    sharding,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size long, lost string"


def words(start, n):
    return " ".join(f"w{i}" for i in range(start, start + n))


# Made up for the tests: nulls, empty texts, repeated rows and ids, odd white space,
# letters beyond ASCII, one text repeating a word, and names that operators use inside.
TEXTS = [
    words(0, 60), words(0, 60), words(0, 58) + " other end", words(30, 60), "Shared Line\n" + words(200, 30),
    " shared line \t\n" + words(300, 30), "der " * 50, "", None, "short", "\n\n", "é ñ ü\x0bß  x\r\ny", "a b c a b c a b c a b c a b c a b c a b c a b c a b",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 3 == 0 else f"s{i % 2}", i, "x") for i, t in enumerate(TEXTS)]
    rows += [rows[3], (None, TEXTS[0], None, None, None), (4, "another text with id four", "s1", 5, "y")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measurements(docs, none):
    def expected(text):
        ws = WORD.findall(text or "")
        runs = Counter(tuple(ws[i:i + 8]) for i in range(len(ws) - 7))
        covered = {j for i in range(len(ws) - 7) if runs[tuple(ws[i:i + 8])] > 1 for j in range(i, i + 8)}
        return len(ws), sum(map(len, ws)), len(covered)

    for r in quality_rules.quality_ledger(docs).collect():
        m = r["ledger"]
        assert (m["n_words"], m["word_chars"], m["n_repeat_words"]) == expected(r["text"])
    assert quality_rules.keep_good_documents(none).columns == none.columns
    kept = quality_rules.keep_good_documents(docs)
    ledger = quality_rules.quality_ledger(docs)
    gone = docs.count() - kept.count()
    ablation = {r["rule"]: r for r in quality_rules.rule_ablation(ledger, "v1").collect()}
    assert set(ablation) == set(quality_rules.POLICIES["v1"])
    assert max(r["n_failed"] for r in ablation.values()) <= gone
    assert all(r["n_failed"] == 0 for r in quality_rules.rule_ablation(quality_rules.quality_ledger(none), "v1").collect())


def test_shared_lines(docs, none):
    out = {r["doc_id"]: r for r in line_dedup.drop_shared_lines(docs.where("doc_id != 4 or size = 4"), 2, counts_col="n").collect()}
    assert out[4]["text"] == words(200, 30) and out[5]["text"] == words(300, 30)
    assert out[0]["text"] == ""  # its only line stands in three rows
    assert out[10]["text"] == "\n\n" and out[10]["n"]["n_dropped"] == 0
    assert out[8]["text"] == "" and out[8]["n"]["n_lines"] == 1
    assert line_dedup.drop_shared_lines(none).count() == 0


def test_texts_with_many_copies_survive_line_and_near_dedup(spark):
    """One of twelve exact copies and one of twelve near copies stay; a shared line goes."""
    copied, nearly = f"{words(0, 40)}\n{words(40, 40)}", f"{words(100, 50)}\n{words(150, 50)}"
    texts = [copied] * 12 + [f"{nearly}\nseen {i}" for i in range(12)] + [f"Shared line\n{words(1000 * i, 40)}" for i in range(1, 13)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lines = corpus_pipeline.drop_shared_lines(spark, df, "")
    kept = corpus_pipeline.keep_one_of_each_group(spark, lines, "").collect()
    assert {r["doc_id"]: r["text"] for r in kept} == {0: copied, 12: f"{nearly}\nseen 0"} | {23 + i: words(1000 * i, 40) for i in range(1, 13)}


def test_repeated_passages_match_a_plain_version(docs, none):
    once = docs.where("not (doc_id = 4 and size = 5)")
    seen, expected = set(), {}
    rows = {(r["doc_id"], r["text"] or "") for r in once.collect()}
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        ws, gone = text.encode().split(), set()
        for k in range(len(ws) - 19):
            run = tuple(ws[k:k + 20])
            gone |= set(range(k, k + 20)) if run in seen else set()
            seen.add(run)
        expected[i] = b" ".join(w for k, w in enumerate(ws) if k not in gone).decode()
    got = repeated_passages.drop_repeated_passages(once)
    assert {r["doc_id"]: r["text"] for r in got.collect()} == expected
    assert got.columns == docs.columns and got.count() == once.count()
    assert repeated_passages.drop_repeated_passages(none).count() == 0


def test_near_duplicates(docs, none):
    groups = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(docs.where("size is null or size != 5"), words=4, percent=80).collect()}
    assert [groups[i]["component"] for i in (0, 1, 2, 3)] == [0, 0, 0, 3]
    assert groups[None]["component"] == 0  # a copy without an id
    assert groups[7]["n_shingles"] == 0 and groups[7]["component"] == 7 and groups[8]["component"] == 8
    assert near_duplicates.near_duplicate_groups(none).count() == 0


def test_sketches_find_every_similar_pair():
    rng, by_sketch, by_set, passed = np.random.default_rng(1), near_duplicates.BySketch(80), near_duplicates.ByShingles(5, 80), 0
    base = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[:n - n // k], rng.integers(0, 1 << 63, n // k, dtype=np.uint64)]))
            for n in (1, 9, 480, 515, 530, 1000, 1100, 3000) for k in (2, 5, 9, 12, 40)]
    sketches = by_sketch.read([near_duplicates.sketch(s) for s in sets])
    for one, own in zip(sketches, sets):
        similar, maybe = by_set.similar(own, by_set.together(sets)), by_sketch.similar(one, by_sketch.together(sketches))
        assert not (similar & ~maybe).any()
        passed += maybe.sum() - similar.sum()
    assert passed < len(sets) ** 2 / 10


def test_near_duplicate_members_that_miss_their_centre(spark):
    """A row of texts, each linked to its neighbours only, still makes one group."""
    rows = [(i, words(4 * i, 60)) for i in range(12)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["component"] for r in near_duplicates.near_duplicate_groups(df, words=3, percent=80).collect()} == {0}
    assert len({r["component"] for r in near_duplicates.near_duplicate_groups(df, words=3, percent=90).collect()}) == 12


def test_one_of_each_group_stays_whatever_the_ids(spark):
    a, b, c = words(0, 60), words(100, 60), words(200, 60)
    rows = [(1, a), (1, b), (1, b), (2, a + " end"), (None, b + " end"), (None, c), (None, c + " end"), (3, ""), (4, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.keep_one_of_each_group(spark, df, "").collect()]
    assert len(kept) == 5 and {(1, a), (1, b), (3, ""), (4, None)} < set(kept)
    assert {i for i, text in kept if text and text.startswith(c)} == {None}


def test_shards_move_only_into_the_new_one(spark, docs, none):
    keys = spark.range(3000).select("id", sharding.jump_hash(F.col("id"), 16).alias("a"), sharding.jump_hash(F.col("id"), 17).alias("b"),
                                    sharding.jump_hash(F.col("id"), 400).alias("c"), sharding.jump_hash(F.col("id"), 401).alias("d")).collect()
    assert all(r["a"] == r["b"] or r["b"] == 16 for r in keys)
    assert all(r["c"] == r["d"] or r["d"] == 400 for r in keys)
    assert 100 < sum(r["b"] == 16 for r in keys) < 260
    assert min(Counter(r["a"] for r in keys).values()) > 120
    placed = sharding.assign_shards(docs, "doc_id", 3, slot_col="slot").collect()
    for shard in range(3):
        slots = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len(placed) == docs.count() and sharding.assign_shards(none, "doc_id", 3, slot_col="slot").count() == 0


def test_fingerprints_add_up(spark):
    a, b = "One here. Two there.", "Three is new.\nFour too."
    df = spark.createDataFrame([(a, b, a + "\n" + b, "Two there. One here.", None)], "a string, b string, both string, turned string, nothing string")
    fp = {c: fingerprints.fingerprint(F.col(c)) for c in df.columns}
    row = df.select(*[f.alias(c) for c, f in fp.items()]).select(
        (fingerprints.as_text(fingerprints.inserted(F.col("a"), F.col("b"))) == fingerprints.as_text(F.col("both"))).alias("sum"),
        (fingerprints.as_text(fingerprints.deleted(F.col("both"), F.col("b"))) == fingerprints.as_text(F.col("a"))).alias("rest"),
        (F.col("nothing.n") == 0).alias("empty"), fingerprints.likeness(F.col("a"), F.col("turned")).alias("same"),
        fingerprints.likeness(F.col("a"), F.col("b")).alias("other"), fingerprints.likeness(F.col("a"), F.col("both")).alias("half")).first()
    assert row["sum"] and row["rest"] and row["empty"] and row["same"] == 1.0
    assert row["other"] < 0.5 < row["half"] < 0.9


def test_next_row_over_many_blocks(spark, none):
    df = spark.range(0, 9001, 3).withColumn("v", F.col("id") * 2)
    got = ordering.with_next(df, "id", F.col("v"), "next").collect()
    assert len(got) == 3001 and all(r["next"] == (2 * (r["id"] + 3) if r["id"] < 9000 else 0) for r in got)
    assert ordering.with_next(none, "doc_id", F.col("text"), "next").count() == 0


def test_mix_meets_targets(spark, docs, none):
    assert mixing.share_targets({"a": 100, "b": 100, "c": 10}, {"a": 1, "b": 2, "c": 3}) == {"a": 60.0, "b": 120.0, "c": 30.0}
    df = spark.range(4000).selectExpr("id", "if(id % 3 = 0, null, concat('s', id % 5)) source", "id * 7919 % 97 size")
    out = mixing.mix_sources(df).selectExpr("source", "size", "mix.*").collect()
    for source in {r["source"] for r in out}:
        own = [r for r in out if r["source"] == source]
        taken = sum(r["size"] * r["copies"] for r in own)
        assert abs(taken - own[0]["target"]) <= 0.01 * own[0]["target"] and max(r["copies"] for r in own) <= 3
    assert mixing.mix_sources(docs).count() == docs.count() and mixing.mix_sources(none).count() == 0


def test_language_of_held_out_texts(spark, none):
    sounds = {"xx": "ka ro mi tu lano keta", "yy": "über schön groß fließt Öl"}  # made-up languages
    rows = [(i, lang, " ".join(sounds[lang].split()[(i * k) % 5 - 1] for k in range(1, 30))) for i in range(40) for lang in sounds]
    df = spark.createDataFrame(rows + [(99, "xx", None), (99, None, "ka")], "doc_id long, lang string, text string")
    profiles = language_id.learn_profiles(df.where("doc_id < 20"))
    got = language_id.identify_language(df.where("doc_id >= 20"), profiles).collect()
    assert all(r["language"]["lang"] == r["lang"] for r in got if r["doc_id"] < 99)
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert [r["language"]["lang"] for r in language_id.identify_language(odd, profiles).collect()] == ["und"] * 3
    empty = language_id.learn_profiles(none.withColumn("lang", F.lit("en")))
    assert language_id.identify_language(df, empty).first()["language"]["lang"] == "und"


def test_a_rare_language_is_learnt_next_to_a_common_one(spark):
    rows = [("xx", f"ka ro mi {words(i, 3)}") for i in range(300)] + [("yy", "über schön groß")]  # made-up languages
    assert language_id.learn_profiles(spark.createDataFrame(rows, "lang string, text string"), max_docs=5).languages == ["xx", "yy"]


def test_quality_score(spark, none):
    rows = [(f"{words(13 * i % 400, 40)} and {i}", 1) for i in range(60)] + [("BUY!! NOW!! " * (5 + i % 9) + str(i), 0) for i in range(60)]
    df = spark.createDataFrame(rows, "text string, label int")
    scored = compression_classifier.score_quality(df, compression_classifier.learn_classifier(df)).collect()
    assert sum((r["score"] > 0.5) == (r["label"] == 1) for r in scored) > 110
    apart = df.withColumn("doc_id", F.expr("hash(text)"))
    joined = compression_classifier.learn_classifier(apart.select("doc_id", "text"), apart.select("doc_id", "label"))
    assert joined == compression_classifier.learn_classifier(df)
    untaught = compression_classifier.learn_classifier(none.withColumn("label", F.lit(1)))
    assert compression_classifier.score_quality(df, untaught).first()["score"] == 0.5


def test_copies_fill_no_dictionary(spark):
    rows = [(f"copied {i} " + words(50 * i, 20), 1) for i in range(8)] * 40 + [(f"only {i} and one footer", i % 2) for i in range(40)]
    learnt = compression_classifier.learn_classifier(spark.createDataFrame(rows, "text string, label int"))
    assert [learnt.good.count(f"copied {i} ".encode()) for i in range(8)].count(1) > 0
    assert max(learnt.good.count(f"copied {i} ".encode()) for i in range(8)) == 1


def test_calibration_where_full_newton_steps_diverge():
    good = [(0, .69), (.05, -.67), (.05, -.63), (.71, -.98), (.05, -.57), (.05, -.62), (.06, -.55), (.05, -.62), (.04, -.63), (.06, -.68)]
    bad = [(.04, .2), (-.04, -1.23), (.02, -2.76)]
    x, y = compression_classifier._features(np.array(good + bad)), np.array([1.0] * len(good) + [0.0] * len(bad))
    assert sum((x @ compression_classifier._calibrate(x, y) > 0) == (y == 1)) >= 12


def test_token_ids_match_a_plain_merge_loop(spark, docs, none, tmp_path):
    merges = [b"ab", b"abc", b"bc", b"aa", b" w", b"w1", b"de", b"der", b"\xc3\xa9", b"cc", b"aab", b"ca", b"cab"]
    ranks = {bytes([i]): i for i in range(256)} | {m: 256 + i for i, m in enumerate(merges)}
    path = tmp_path / "ranks"
    path.write_text("".join(f"{base64.b64encode(t).decode()} {i}\n" for t, i in ranks.items()))
    vocabulary = bpe.read_vocabulary(spark, str(path))

    def plain(word):
        if word in ranks:
            return [ranks[word]]
        parts = [word[i:i + 1] for i in range(len(word))]
        while pairs := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
            _, i = min(pairs)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [ranks[p] for p in parts]

    some = [hashlib.sha256(bytes([i])).hexdigest().translate(str.maketrans("0123456789def", "abcabcabcabca")).encode()[:i % 40 + 1] for i in range(200)]
    some += [b"a" * n for n in range(1, 30)]
    assert [list(memoryview(x).cast("I")) for x in bpe.replay_merges(some, vocabulary)] == [plain(w) for w in some]
    back = bpe.decode_ids(bpe.encode_texts(docs, vocabulary), vocabulary).collect()
    assert all(bytes(r["decoded"]).decode() == (r["text"] or "") for r in back)
    assert bpe.encode_texts(none, vocabulary).count() == 0


def test_large_ids_next_to_a_null(spark):
    """Whole numbers above 2^53 stay exact in a table that also has a null id."""
    big = 2**53
    same = " ".join(f"w{i}" for i in range(40))
    rows = [(big + 1, "one " * 3 + same), (big, same), (None, "a text of its own without any company"), (big + 3, "two unlike words here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    groups = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted((r["doc_id"], r["component"]) for r in groups if r["doc_id"]) == [(big, big), (big + 1, big), (big + 3, big + 3)]
    assert {r["doc_id"] for r in near_duplicates.keep_one_of_each_group(docs).collect()} == {None, big, big + 3}
    kept = {r["doc_id"]: r["text"] for r in repeated_passages.drop_repeated_passages(docs).collect()}
    assert kept[big] == same and kept[big + 1] == "one one one"


@pytest.mark.parametrize("rows", [[("a", 5), ("a", 7)], [("a", 1), ("b", 100), ("b", 50)], [(None, 0)]])
def test_mixing_sources_with_whole_rates(spark, rows):
    """One source keeps its documents; a source at its cap takes each of them three times."""
    got = mixing.mix_sources(spark.createDataFrame(rows, "source string, size long")).collect()
    for source in {s for s, _ in rows}:
        mine = [r for r in got if r["source"] == source]
        taken = sum(r["size"] * r["mix"]["copies"] for r in mine)
        assert abs(taken - mine[0]["mix"]["target"]) <= max(r["size"] for r in mine)
        assert all(0 <= r["mix"]["copies"] <= 3 for r in mine)


def test_rates_are_tilted_by_length(spark):
    """Cutting a source of long texts would make the corpus shorter; other sources' long texts make up for it."""
    rows = [("a", 1000)] * 300 + [("b", 1000)] * 60 + [("b", 10)] * 6000 + [("c", 30)] * 3000
    got = mixing.mix_sources(spark.createDataFrame(rows, "source string, size long").withColumn("id", F.monotonically_increasing_id()))
    rows = got.groupBy("source", "size").agg(F.avg("mix.copies").alias("rate"), F.sum(F.col("size") * F.col("mix.copies")).alias("taken"),
                                             F.first("mix.target").alias("target")).collect()
    rate = {(r["source"], r["size"]): r["rate"] for r in rows}
    for source in "abc":
        mine = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in mine) / mine[0]["target"] - 1) < 0.01
    assert rate["b", 1000] > 1.2 * rate["b", 10]
