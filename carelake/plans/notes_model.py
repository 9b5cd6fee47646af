"""A learned note-category model, evaluated against the keyword rule.

The only feature is the note's raw category text.  For each distinct
(normalised) text seen in training, the model keeps the label observed most
often, unless the keyword rule was right at least as often on those
training notes, in which case it keeps the rule's answer; texts never seen
in training fall back to the keyword rule.  Training statistics are one
aggregate over (text, label), so the model scales with the number of
distinct texts, not notes.

One fifth of the labelled notes, chosen by a hash of the note id (never by
label), is held out for evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import classify_keywords, strip_ws


def _text(c="note_category"):
    return F.coalesce(F.lower(strip_ws(F.col(c))), F.lit("\u0000null"))


def held_out(note_id_col="note_id", folds: int = 5) -> F.Column:
    return F.pmod(F.xxhash64(F.col(note_id_col)), F.lit(folds)) == 0


def train_note_model(notes: DataFrame) -> DataFrame:
    """(text, label) decisions learned from labelled, non-held-out notes."""
    train = notes.where(F.col("expected_category").isNotNull() & ~held_out()).select(
        _text().alias("text"), "expected_category",
        classify_keywords(F.col("note_category")).alias("rule"))
    per_label = train.groupBy("text", "expected_category").agg(
        F.count(F.lit(1)).alias("n"), F.first("rule").alias("rule"))
    per_text = per_label.groupBy("text").agg(
        F.max_by(F.struct("expected_category"),
                 F.struct("n", F.col("expected_category") == F.col("rule"),
                          F.col("expected_category"))).alias("_best"),
        F.max("n").alias("_best_n"),
        F.sum(F.when(F.col("expected_category") == F.col("rule"), F.col("n"))
              .otherwise(0)).alias("_rule_n"),
        F.first("rule").alias("rule"))
    return per_text.select(
        "text",
        F.when(F.col("_best_n") > F.col("_rule_n"), F.col("_best.expected_category"))
        .otherwise(F.col("rule")).alias("label"))


def note_category_model(notes: DataFrame) -> DataFrame:
    """note_id, predicted_category and held_out for every note."""
    model = train_note_model(notes)
    scored = notes.select("note_id", "note_category", _text().alias("text"),
                          (held_out() & F.col("expected_category").isNotNull()).alias("held_out"))
    return scored.join(model, "text", "left").select(
        "note_id",
        F.coalesce(F.col("label"), classify_keywords(F.col("note_category")))
        .alias("predicted_category"),
        "held_out")


def note_model_evaluation(notes: DataFrame, predictions: DataFrame) -> DataFrame:
    """Held-out accuracy of the learned model and of the keyword rule."""
    j = notes.select("note_id", "note_category", "expected_category") \
        .join(predictions, "note_id") \
        .where(F.col("held_out") & F.col("expected_category").isNotNull())
    rule = classify_keywords(F.col("note_category"))
    agg = j.agg(F.count(F.lit(1)).alias("notes"),
                F.count_if(F.col("predicted_category") == F.col("expected_category")).alias("m"),
                F.count_if(rule == F.col("expected_category")).alias("r"))
    return agg.select(F.inline(F.array(
        F.struct(F.lit("model").alias("method"), F.col("notes"), F.col("m").alias("correct")),
        F.struct(F.lit("keyword_rule").alias("method"), F.col("notes"),
                 F.col("r").alias("correct"))))) \
        .withColumn("accuracy", F.when(F.col("notes") > 0, F.col("correct") / F.col("notes")))
