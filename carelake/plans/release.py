"""Event histories for researchers, without identifiers or calendar dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import age_band, classify_keywords
from carelake.plans import audits
from carelake.plans.tables import SourceTables

RELEASE_COLUMNS = ("patient_token", "seq", "source", "day", "code", "sex", "age_band")
_BLOCK = 64


def keyed_token(spark: SparkSession, value: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of a text, in hex; nobody can compute it without the secret.

    The key reaches Spark as data, so that no plan or log shows it.
    """
    if not 16 <= len(secret) <= _BLOCK:
        raise ValueError(f"the secret must have 16 to {_BLOCK} bytes")
    padded = secret.ljust(_BLOCK, b"\0")
    keys = spark.createDataFrame([(bytearray(b ^ 0x36 for b in padded), bytearray(b ^ 0x5C for b in padded))],
                                 "inner_key binary, outer_key binary")
    inner = F.sha2(F.concat(keys.select("inner_key").scalar(), value.cast("binary")), 256)
    return F.sha2(F.concat(keys.select("outer_key").scalar(), F.unhex(inner)), 256)


def research_release(t: SourceTables, secret: bytes) -> tuple[DataFrame, DataFrame]:
    """The released histories, and the restricted link from patient_token to patient_id.

    Each history is the patient's timeline in its order.  `day` counts from its first
    event; notes carry their predicted category, as raw ones may hold free text.  Sex
    and age band are null for a patient without exactly one demographic row.
    """
    events = audits.patient_timeline(t, notes=t.notes.withColumn("note_category", classify_keywords("note_category")))
    starts = events.groupBy("patient_id").agg(F.min("event_date").alias("start"))
    people = t.patients.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.count("*").alias("rows"), F.any_value("sex").alias("sex"), F.any_value(age_band(F.col("age_years"))).alias("age_band")
    ).where("rows = 1").drop("rows")
    links = starts.join(people, "patient_id", "left").withColumn("patient_token", keyed_token(t.spark, F.col("patient_id"), secret))
    released = events.join(links, "patient_id").withColumn("day", F.datediff("event_date", "start")).select(*RELEASE_COLUMNS)
    # Files in order of the tokens tell nothing of the order of the ids.
    return released.repartition("patient_token").sortWithinPartitions("patient_token", "seq"), links.select("patient_token", "patient_id")
