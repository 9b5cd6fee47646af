"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one failure bit per rule, so a policy (a named set of rules) is a mask:
changing it, or asking what each of its rules costs, needs no text.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.columns import WORD, col, free_name, let, text_or_empty

WINDOW = 8

# Rule name -> when a document fails it, given its measurements.  A rule's place
# is its bit; new rules go to the end so that stored ledgers stay readable.
RULES = {
    "too_short": lambda m: m["n_words"] < 20,
    "repeated_passages": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "exclamations": lambda m: 10 * m["n_exclamations"] > 3 * m["n_words"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"]),
}

# Policy versions: the rules that reject a document.
POLICIES = {
    "base": ("too_short", "repeated_passages"),
    "v1": tuple(RULES),
}


def policy_mask(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _pair_hashes(hashes: Column, shift: int) -> Column:
    """Joins each hash with the one `shift` places on; the tail is meaningless."""
    return F.zip_with(hashes, F.slice(hashes, F.lit(shift + 1), F.greatest(F.size(hashes), F.lit(1))),
                      lambda a, b: F.xxhash64(a, b))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight words which occurs twice or more.

    Window hashes come from doubling (1, 2, 4, 8 words), so the cost is linear.
    """
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def repeats(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(placed, lambda p: F.filter(p, lambda x, i: F.coalesce(
            (F.get(p, i - 1)["h"] == x["h"]) | (F.get(p, i + 1)["h"] == x["h"]),
            F.get(p, i - 1)["h"] == x["h"], F.get(p, i + 1)["h"] == x["h"], F.lit(False))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
            let(F.sort_array(F.transform(starts, lambda x: x["i"])), covered))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for shift in (1, 2, 4):
        hashes = let(hashes, partial(_pair_hashes, shift=shift))
    return F.when(F.size(words) < WINDOW, F.lit(0)).otherwise(
        let(F.slice(hashes, F.lit(1), F.size(words) - (WINDOW - 1)), repeats))


def _measurements(text: Column) -> Column:
    def measure(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
            (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
               lambda words: let(lines, lambda ls: measure(words, ls)))


def quality_ledger(docs: DataFrame, text_col: str = "text", ledger_col: str = "ledger") -> DataFrame:
    """Adds a struct column with the measurements and `failed`, one bit per rule.

    Null and empty texts have no words and fail `too_short`.  Each row is judged
    by its own text, so repeated rows get equal ledgers.  A column that already
    bears the ledger's name is replaced.
    """
    def judge(m: Column) -> Column:
        failed = F.lit(0).cast("long")
        for i, fails in enumerate(RULES.values()):
            failed = failed.bitwiseOR(F.when(fails(m), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
        return m.withField("failed", failed)

    return docs.withColumn(ledger_col, let(text_or_empty(text_col), lambda text: let(_measurements(text), judge)))


def passes(policy: str, ledger_col: str = "ledger") -> Column:
    """True where no rule of the policy failed."""
    return col(ledger_col)["failed"].bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def rule_ablation(ledger: DataFrame, policy: str, ledger_col: str = "ledger") -> DataFrame:
    """What each rule of a policy rejects: (rule, n_failed, n_only), in documents.

    `n_only` counts documents that would come back without the rule.  Documents
    are first counted per failure mask, so at most 2^rules rows are compared.
    An empty ledger gives every rule zero counts.
    """
    mask = F.lit(policy_mask(policy)).cast("long")
    masks = ledger.groupBy(col(ledger_col)["failed"].bitwiseAND(mask).alias("failed")).count()
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit"))
                      for r in POLICIES[policy]])
    spark = ledger.sparkSession
    none = spark.range(1).select(F.lit(0).cast("long").alias("failed"), F.lit(0).cast("long").alias("count"))
    return (masks.unionAll(none).select("failed", "count", F.inline(rules))
            .groupBy("rule")
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_only")))


def keep_good_documents(docs: DataFrame, policy: str = "v1", text_col: str = "text") -> DataFrame:
    """The documents that pass the policy, with their columns as they were."""
    ledger = free_name("ledger", docs)
    return quality_ledger(docs, text_col, ledger).where(passes(policy, ledger)).select(*[col(c) for c in docs.columns])
