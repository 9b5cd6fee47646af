"""Near-duplicate documents by exact Jaccard similarity of word shingles.

A grouped prefix join.  Two similar sets share one of their first shingles in any
fixed order; rare shingles come first here, so that few documents meet.
Documents with the same first shingles and size form a group.  Groups that share
a first shingle gather around the smallest of them, their centre; only there are
they expanded into members and compared.

Members are first compared by sketches, which are much smaller than texts and never
miss a similar pair.  Whole texts then travel once, and only those that may have a
near duplicate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from typing import Any, NamedTuple, Protocol

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.columns import col, free_name, text_or_empty
from carelake.llm.mixing import stored
from carelake.llm.words import WordHashes, counter_of, run_counts, run_hashes, slices
from carelake.operators.components import linked_components
from carelake.operators.lookup import bounded_broadcast

_MEMBERS_PER_BLOCK = 512
_MEMBERS_PER_CENTRE = 4096
_SENT_KEYS = 250_000


def shingle_sets(texts: list[str], words: int, known: WordHashes) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; A-Z count as a-z.

    A text with fewer words is one shingle; one without words has none.
    """
    data = [text.encode().lower() for text in texts]  # bytes.lower touches A-Z only
    for start, stop in slices(data):
        hashes, begins = known.of(data[start:stop])
        runs = run_hashes(hashes, words)
        for a, b in zip(begins[:-1].tolist(), (begins[1:] - 1).tolist(), strict=True):
            if b - a >= words:
                yield np.unique(runs[a:b - words + 1])
            else:
                yield run_hashes(hashes[a:b], b - a) if b > a else runs[:0]


def sketch(shingles: np.ndarray) -> bytes:
    """The set's size and, for about as many buckets, whether each holds an odd number of shingles.

    Shingles that two sets share cancel out, so their sketches differ in no more places
    than the sets do.
    """
    buckets = 1 << max(9, (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets) & 1
    return len(shingles).to_bytes(8, "little") + np.packbits(odd.astype(np.uint8)).tobytes()


class Comparison(Protocol):
    """How members of a cluster are compared, by what they carry as `content`."""

    def read(self, contents: list) -> Iterable: ...

    def together(self, members: list) -> Any: ...

    def similar(self, one: Any, others: Any) -> np.ndarray: ...


class BySketch(NamedTuple):
    """Finds every similar pair, and few others."""

    percent: int

    def read(self, contents: list[bytes]) -> list[np.ndarray]:
        return [np.frombuffer(c, np.uint64) for c in contents]

    def together(self, members: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Places and sketches of the members, by length."""
        sizes = np.array([len(m) for m in members])
        return [(np.flatnonzero(sizes == n), np.stack([m for m in members if len(m) == n])) for n in np.unique(sizes)]

    def similar(self, one: np.ndarray, others: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        found = np.zeros(sum(len(places) for places, _ in others), bool)
        for places, rows in others:
            a, b = one[None, 1:], rows[:, 1:]
            while a.shape[1] != b.shape[1]:  # halves of the longer one are laid over each other
                half = max(a.shape[1], b.shape[1]) // 2
                a, b = (x[:, :half] ^ x[:, half:] if x.shape[1] > half else x for x in (a, b))
            differ = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)
            size, sizes = int(one[0]), rows[:, 0].astype(np.int64)
            found[places] = (((100 + self.percent) * differ <= (100 - self.percent) * (size + sizes))
                             & (100 * np.minimum(size, sizes) >= self.percent * np.maximum(size, sizes)))
        return found


class ByShingles(NamedTuple):
    """The exact comparison, of whole texts."""

    words: int
    percent: int

    def read(self, contents: list[str]) -> Iterator[np.ndarray]:
        return shingle_sets(contents, self.words, WordHashes())

    def together(self, members: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.array([len(m) for m in members])
        return np.concatenate(members), np.cumsum([0, *sizes[:-1]]), sizes

    def similar(self, one: np.ndarray, others: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        tokens, starts, sizes = others
        there = one[np.minimum(np.searchsorted(one, tokens), len(one) - 1)] == tokens
        both = np.add.reduceat(there.astype(np.int64), starts)
        return 100 * both >= self.percent * (len(one) + sizes - both)


def _with_prefixes(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Adds set size and hash, the group, and the first shingles of a task's new groups."""
    counts = texts.sparkSession.sparkContext.broadcast(run_counts(texts, words, fold_case=True))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, seen = WordHashes(), set()
        for batch in batches:
            rows = []
            for shingles in shingle_sets(list(batch["text"]), words, known):
                n = len(shingles)
                if not n:
                    rows.append((0, None, None, None, None))
                    continue
                order = np.lexsort((shingles, counts.value[counter_of(shingles)]))
                first = np.sort(shingles[order[:n - (percent * n + 99) // 100 + 1]])
                group = int.from_bytes(blake2b(first.tobytes() + n.to_bytes(8, "little"), digest_size=8).digest(), "little", signed=True)
                rows.append((n, blake2b(shingles.tobytes(), digest_size=16).digest(), group,
                             None if group in seen else first.view(np.int64), sketch(shingles)))
                seen.add(group)
            if len(seen) > 1_000_000:
                seen.clear()
            found = pd.DataFrame(rows, columns=["n_shingles", "set_key", "group", "first", "sketch"])
            yield pd.concat([batch[["id", "text_key"]].reset_index(drop=True), found.astype({"group": "Int64"})], axis=1)

    # Ids travel as text: pandas would round large ones next to a null.
    named = texts.withColumn("id", F.col("id").cast("string"))
    found = named.mapInPandas(describe, "id string, text_key binary, n_shingles long, set_key binary, group long, first array<long>, sketch binary")
    return found.withColumn("id", F.col("id").cast(texts.schema["id"].dataType))


def _links(clusters: DataFrame, contents: DataFrame, compare: Comparison) -> DataFrame:
    """Links (a, b) between the sets of each cluster; enough of them to connect all that are similar.

    `clusters` has cluster, set_key and text_key; `contents` what `compare` reads, by text_key.
    Members are first compared with their cluster's centre, its smallest set key, of
    which a large cluster has copies in several tasks.  Only members that are not
    linked to it must meet the others, in blocks of bounded size, so a large group of
    copies that resemble one centre costs one comparison each.
    """
    def meet_centre(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by cluster and part, the centre first."""
        centre = None
        for batch in batches:
            linked = []
            for first, member in zip(batch["first"], compare.read(list(batch["content"])), strict=True):
                if first:
                    centre = compare.together([member])
                linked.append(bool(first or compare.similar(member, centre)[0]))
            met = batch[["cluster", "set_key", "text_key", "centre_key", "n"]].assign(linked=linked)
            yield met[~batch["first"] | (batch["part"] == 0)]

    centres = clusters.groupBy("cluster").agg(F.min("set_key").alias("centre_key"), F.count("*").alias("n")).where("n > 1")
    parts, first = F.ceil(F.col("n") / _MEMBERS_PER_CENTRE).cast("int"), F.col("set_key") == F.col("centre_key")
    part = F.when(first, F.sequence(F.lit(0), parts - 1)).otherwise(F.array(F.pmod(F.xxhash64("set_key"), parts).cast("int")))
    dealt = clusters.join(centres, "cluster").select("*", first.alias("first"), F.explode(part).alias("part"))
    met = stored(dealt.join(contents, "text_key").repartition("cluster", "part").sortWithinPartitions(
        "cluster", "part", F.desc("first")).mapInPandas(
        meet_centre, "cluster long, set_key binary, text_key binary, centre_key binary, n long, linked boolean"), "near-duplicates")
    several = met.where("not linked and n > 2").select("cluster").distinct()
    n_blocks = F.ceil(F.col("n") / _MEMBERS_PER_BLOCK).cast("int")
    spread = (met.join(several, "cluster", "left_semi").join(contents, "text_key").withColumn("blocks", n_blocks)
              .withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")))
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    rows = (spread.where(~F.col("linked")).select("cluster", F.col("block").alias("i"), F.explode(others).alias("j"), F.lit(True).alias("asks"), "set_key", "content")
            .unionAll(spread.select("cluster", F.explode(others).alias("i"), F.col("block").alias("j"), F.lit(False), "set_key", "content")))

    def meet_others(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("set_key", ignore_index=True)
        members, keys, asks = list(compare.read(list(rows["content"]))), list(rows["set_key"]), rows["asks"].to_numpy()
        there = np.flatnonzero(~asks)
        found: list[tuple[bytes, bytes]] = []
        root = {k: k for k in keys}

        def top(k: bytes) -> bytes:
            while root[k] != k:
                root[k] = k = root[root[k]]
            return k

        if len(there) and asks.any():
            together = compare.together([members[k] for k in there])
            for k in np.flatnonzero(asks):
                for other in there[compare.similar(members[k], together)]:
                    a, b = top(keys[k]), top(keys[other])
                    if a != b:
                        root[a] = b
                        found.append((keys[k], keys[other]))
        return pd.DataFrame(found, columns=["a", "b"])

    rest = rows.groupBy("cluster", "i", "j").applyInPandas(meet_others, "a binary, b binary")
    return met.where("linked and set_key != centre_key").select(F.col("set_key").alias("a"), F.col("centre_key").alias("b")).unionAll(rest)


def _text_key(text_col: str) -> Column:
    return F.unhex(F.md5(text_or_empty(text_col)))


def _labelled(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """(id, text_key, n_shingles, label) for every row; linked rows share a label, texts without words have none."""
    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"), _text_key(text_col).alias("text_key"))
    rows = stored(_with_prefixes(texts, words, percent), "shingles")
    members = rows.where("set_key is not null").groupBy("group", "set_key", "n_shingles").agg(
        F.min("text_key").alias("text_key"), F.min("sketch").alias("content"))

    # Groups that share a first shingle, each with the smallest group there.
    shared = Window.partitionBy("shingle")
    near = (rows.where("first is not null").select("group", F.explode("first").alias("shingle"))
            .withColumn("centre", F.min("group").over(shared)).where("group != centre").select("group", "centre").distinct())
    gathered = near.unionAll(near.select(F.col("centre").alias("group"), "centre"))
    several = members.groupBy("group").count().where("count > 1").select("group", F.col("group").alias("centre"))
    clusters = gathered.unionAll(several).distinct().join(members, "group").withColumnRenamed("centre", "cluster")
    # A set can only be similar to others if it is to one of its neighbours in size.
    by_size = Window.partitionBy("cluster").orderBy("n_shingles", "set_key")
    close = ((100 * F.lag("n_shingles").over(by_size) >= percent * F.col("n_shingles"))
             | (100 * F.col("n_shingles") >= percent * F.lead("n_shingles").over(by_size)))
    clusters = stored(clusters.withColumn("close", close).where("close").select("cluster", "set_key", "text_key", "content"), "clusters")
    sketches = clusters.select("text_key", "content").dropDuplicates(["text_key"])
    alike = linked_components(_links(clusters.drop("content"), sketches, BySketch(percent)))
    # Each set is now in one cluster only, with all that it can be similar to.
    clusters = stored(alike.select(F.xxhash64("component").alias("cluster"), F.col("node").alias("set_key")).join(
        clusters.select("set_key", "text_key").distinct(), "set_key"), "alike")
    wanted = bounded_broadcast(clusters.select("text_key"), _SENT_KEYS)
    found = stored(texts.join(wanted, "text_key", "left_semi").select("text_key", F.col("text").alias("content"))
                   .dropDuplicates(["text_key"]), "texts")
    links = _links(clusters, found, ByShingles(words, percent))

    labels = linked_components(links).select(F.col("node").alias("set_key"), F.col("component").alias("label"))
    return rows.select("id", "text_key", "n_shingles", "set_key").join(labels, "set_key", "left").select(
        "id", "text_key", "n_shingles", F.coalesce("label", "set_key").alias("label"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                          percent: int = 80) -> DataFrame:
    """(id, n_shingles, component) for every row.

    Rows link when their sets of `words`-word shingles have a Jaccard similarity of
    `percent` / 100 or more; component is the smallest id that links lead to.  Null
    and empty texts link with nothing.  Equal texts always link, and so do repeated
    rows, each of which is returned.  Null ids take part; a component without any
    other id is null.
    """
    labelled = _labelled(docs, id_col, text_col, words, percent)
    names = labelled.where("label is not null").groupBy("label").agg(F.min("id").alias("component"))
    return labelled.join(names, "label", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("label").isNull(), F.col("id")).otherwise(F.col("component")).alias("component"))


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                           percent: int = 80) -> DataFrame:
    """The row with the smallest id of each group of near duplicates, null ids last.

    A hash of the text decides between equal ids, so different texts under one id
    are told apart.  Texts without words are in no group: each stays once per id.
    """
    key = free_name("key", docs)
    rows = _labelled(docs, id_col, text_col, words, percent).select("label", F.struct("id", "text_key").alias(key))
    alone = F.when(F.col("label").isNull(), F.col(key))
    first = rows.groupBy("label", alone.alias("alone")).agg(F.min(F.struct(F.col(key)["id"].isNull(), F.col(key))).alias("first"))
    keyed = docs.withColumn(key, F.struct(col(id_col).alias("id"), _text_key(text_col).alias("text_key")))
    return keyed.join(first.select(F.col("first")[key].alias(key)), key, "left_semi").dropDuplicates([key]).drop(key)
