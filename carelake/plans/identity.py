"""Cross-site patient identity linking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import strip_ws
from carelake.operators.components import connected_components


def identity_keys(patients: DataFrame) -> DataFrame:
    """(node, key) pairs: e-mail (lower-cased, trimmed), phone digits, and
    lower-cased first name + last name + birth date when all three exist."""
    node = F.concat(F.col("site_id"), F.lit(":"), F.col("patient_id"))
    email = F.lower(strip_ws(F.col("contact_email")))
    phone = F.regexp_replace(F.col("contact_phone"), "[^0-9]", "")
    name = F.when(F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
                  & F.col("date_of_birth").isNotNull(),
                  F.concat_ws("\u0001", F.lower("first_name"), F.lower("last_name"),
                              F.col("date_of_birth").cast("string")))
    keys = F.array(
        F.when(email.isNotNull(), F.concat(F.lit("e:"), email)),
        F.when(phone.isNotNull() & (phone != ""), F.concat(F.lit("p:"), phone)),
        F.when(name.isNotNull(), F.concat(F.lit("n:"), name)))
    return (patients.where(F.col("patient_id").isNotNull())
            .select(node.alias("node"), F.explode(keys).alias("key"))
            .where(F.col("key").isNotNull()))


def patient_identity_links(patients: DataFrame) -> DataFrame:
    """Patient rows grouped into identities through shared details, taken
    transitively; rows linked to no other row are left out."""
    comps = connected_components(identity_keys(patients))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    linked = comps.join(sizes, "component").where(F.col("group_size") >= 2)
    rows = patients.where(F.col("patient_id").isNotNull()).select(
        "site_id", "patient_id",
        F.concat(F.col("site_id"), F.lit(":"), F.col("patient_id")).alias("node"))
    return rows.join(linked, "node").select(
        "site_id", "patient_id", F.col("component").alias("identity"), "group_size")
