"""Cleaning of the seven raw sources.

Each cleaner takes the raw frame (with the internal arrival columns of
``carelake.sources.tables``) and returns the cleaned rows, keeping the
internal columns plus a few ``_``-prefixed flags that the quality report
counts.  ``public(df, COLUMNS)`` projects to the published columns.

Rules applied, in order: missing-value tokens (text sources only), white
space trimming, keep-first dedup on the record key, date parsing, then the
table's own rules.  Every counter is taken after dedup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.config import MIN_READ_DEPTH
from carelake.functions import (
    nan_to_null,
    normalize_icd10,
    normalize_sex,
    normalize_test_name,
    null_tokens_to_null,
    parse_date,
    strip_ws,
)
from carelake.operators.dedup import keep_first
from carelake.sources.tables import INTERNAL

PATIENT_COLUMNS = ("patient_id", "first_name", "last_name", "date_of_birth", "sex",
                   "blood_group", "admission_dt", "discharge_dt", "contact_phone",
                   "contact_email", "site", "site_id")
LAB_COLUMNS = ("lab_result_id", "patient_id", "test_name", "test_value", "test_unit",
               "collection_date", "ordering_physician", "site_name")
DIAGNOSIS_COLUMNS = ("diagnosis_id", "patient_id", "icd10_code", "description",
                     "diagnosis_date", "diagnosing_physician", "is_primary", "notes",
                     "severity", "status")
MEDICATION_COLUMNS = ("medication_id", "patient_id", "medication_name", "dosage", "route",
                      "frequency", "start_date", "end_date", "prescribing_physician",
                      "status")
NOTE_COLUMNS = ("note_id", "patient_id", "note_category", "expected_category", "note_date",
                "author", "word_count", "is_addendum")
VARIANT_COLUMNS = ("variant_id", "patient_id", "gene", "chromosome", "position",
                   "ref_allele", "alt_allele", "variant_type", "allele_frequency",
                   "read_depth", "clinical_significance", "sample_date",
                   "sequencing_platform")


def public(df: DataFrame, columns) -> DataFrame:
    """Project a cleaned frame to its published columns."""
    return df.select(*columns)


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in INTERNAL]


def _tidy_text(df: DataFrame, null_tokens: bool, columns=None) -> DataFrame:
    """Null out missing-value tokens (optionally), then trim white space."""
    cols = columns if columns is not None else _text_columns(df)
    out = {}
    for c in cols:
        v = null_tokens_to_null(F.col(c)) if null_tokens else F.col(c)
        out[c] = strip_ws(v)
    return df.withColumns(out)


def _date_text(*names):
    """Keep the date text as it stood before parsing, for parse audits."""
    return [F.col(n).cast("string").alias(f"_txt_{n}") for n in names]


def flatten_nested_patients(raw: DataFrame) -> DataFrame:
    """Nested-site records to the flat site's eleven columns (null struct, null fields)."""
    return raw.select(
        F.col("patientID").alias("patient_id"),
        F.col("name.given").alias("first_name"),
        F.col("name.family").alias("last_name"),
        F.col("birthDate").alias("date_of_birth"),
        F.col("gender").alias("sex"),
        F.col("bloodType").alias("blood_group"),
        F.col("encounter.admissionDate").alias("admission_dt"),
        F.col("encounter.dischargeDate").alias("discharge_dt"),
        F.col("encounter.facility").alias("site"),
        F.col("contact.phone").alias("contact_phone"),
        F.col("contact.email").alias("contact_email"),
        *INTERNAL,
    )


def clean_patients(flat: DataFrame, site_id: str, null_tokens: bool, every_row: bool = False) -> DataFrame:
    """Shared rules of both patient sites, on the flat eleven-column layout.

    With `every_row`, later rows of a patient id stay too.  Flags: ``_discharge_nulled`` (discharge before admission) and
    ``_sex_missing`` (sex null before coding).
    """
    text = [c for c in PATIENT_COLUMNS if c != "site_id"]
    tidy = _tidy_text(flat.select(*text, *INTERNAL), null_tokens, text)
    kept = tidy if every_row else keep_first(tidy, "patient_id")
    dob = parse_date(F.col("date_of_birth"))
    adm = parse_date(F.col("admission_dt"))
    dis = parse_date(F.col("discharge_dt"))
    early = dis < adm
    return kept.select(
        "patient_id", "first_name", "last_name",
        dob.alias("date_of_birth"),
        normalize_sex(F.col("sex")).alias("sex"),
        "blood_group",
        adm.alias("admission_dt"),
        F.when(early, F.lit(None).cast("date")).otherwise(dis).alias("discharge_dt"),
        "contact_phone", "contact_email", "site",
        F.lit(site_id).alias("site_id"),
        F.coalesce(early, F.lit(False)).alias("_discharge_nulled"),
        F.col("sex").isNull().alias("_sex_missing"),
        *_date_text("date_of_birth", "admission_dt", "discharge_dt"),
        *INTERNAL,
    )


def clean_patients_flat(raw: DataFrame, every_row: bool = False) -> DataFrame:
    """Flat site (Alpha): tokens, trim, dedup, dates, discharge check, sex, tag."""
    return clean_patients(raw, "ALPHA", null_tokens=True, every_row=every_row)


def clean_patients_nested(raw: DataFrame, every_row: bool = False) -> DataFrame:
    """Nested site (Beta): flatten, then the same rules without null tokens."""
    return clean_patients(flatten_nested_patients(raw), "BETA", null_tokens=False, every_row=every_row)


def clean_labs(raw: DataFrame, further: tuple[str, ...] = ()) -> DataFrame:
    """Lab results: rename, dedup, dates, non-positive values nulled, test names.

    Text is not trimmed apart from the test name.  `further` columns pass through
    unchanged.  Flags: ``_value_nonpos``
    (raw value zero or negative) and ``_raw_test_name``.
    """
    df = raw.withColumnRenamed("patient_ref", "patient_id")
    kept = keep_first(df, "lab_result_id")
    v = nan_to_null(F.col("test_value"))
    return kept.select(
        "lab_result_id", "patient_id",
        normalize_test_name(F.col("test_name")).alias("test_name"),
        F.when(v > 0, v).alias("test_value"),
        "test_unit",
        parse_date(F.col("collection_date").cast("string")).alias("collection_date"),
        "ordering_physician", "site_name", *further,
        F.coalesce(F.col("test_value") <= 0, F.lit(False)).alias("_value_nonpos"),
        F.col("test_name").alias("_raw_test_name"),
        *_date_text("collection_date"),
        *INTERNAL,
    )


def clean_diagnoses(raw: DataFrame) -> DataFrame:
    """Diagnoses: tokens, trim, dedup, date, ICD-10 code normalisation."""
    tidy = _tidy_text(raw, null_tokens=True)
    kept = keep_first(tidy, "diagnosis_id")
    return kept.select(*_date_text("diagnosis_date"), *kept.columns).withColumns({
        "icd10_code": normalize_icd10(F.col("icd10_code")),
        "diagnosis_date": parse_date(F.col("diagnosis_date")),
    }).select(*DIAGNOSIS_COLUMNS, "_txt_diagnosis_date", *INTERNAL)


def clean_medications(raw: DataFrame) -> DataFrame:
    """Medication orders: trim, dedup, dates; an end before its start is nulled.

    Flag: ``_end_nulled``.
    """
    tidy = _tidy_text(raw, null_tokens=False)
    kept = keep_first(tidy, "medication_id")
    start = parse_date(F.col("start_date"))
    end = parse_date(F.col("end_date"))
    early = end < start
    return kept.select(*_date_text("start_date", "end_date"), *kept.columns).withColumns({
        "start_date": start,
        "end_date": F.when(early, F.lit(None).cast("date")).otherwise(end),
        "_end_nulled": F.coalesce(early, F.lit(False)),
    }).select(*MEDICATION_COLUMNS, "_end_nulled", "_txt_start_date", "_txt_end_date",
              *INTERNAL)


def clean_notes(raw: DataFrame) -> DataFrame:
    """Clinical note metadata: tokens, trim, dedup, date."""
    tidy = _tidy_text(raw, null_tokens=True)
    kept = keep_first(tidy, "note_id")
    return kept.select(*_date_text("note_date"), *kept.columns) \
        .withColumn("note_date", parse_date(F.col("note_date"))) \
        .select(*NOTE_COLUMNS, "_txt_note_date", *INTERNAL)


def deduped_variants(raw: DataFrame) -> DataFrame:
    """Variant calls after rename, dedup, numeric coercion and date parsing,
    with the reliability flags, before the reliability filter."""
    df = raw.withColumnRenamed("patient_ref", "patient_id")
    kept = keep_first(df, "variant_id")
    depth = F.col("read_depth").try_cast("long")
    af = nan_to_null(F.col("allele_frequency").try_cast("double"))
    sig = F.col("clinical_significance")
    out = kept.select(*_date_text("sample_date"), *kept.columns).withColumns({
        "read_depth": depth,
        "allele_frequency": af,
        "sample_date": parse_date(F.col("sample_date").cast("string")),
    })
    return out.withColumns({
        "_low_depth": F.coalesce(F.col("read_depth") < MIN_READ_DEPTH, F.lit(False)),
        "_bad_af": F.coalesce((F.col("allele_frequency") <= 0)
                              | (F.col("allele_frequency") > 1), F.lit(False)),
        "_no_sig": sig.isNull() | (strip_ws(sig) == ""),
        "_reliable": F.coalesce((F.col("read_depth") >= MIN_READ_DEPTH)
                                & (F.col("allele_frequency") > 0)
                                & (F.col("allele_frequency") <= 1)
                                & (strip_ws(sig) != ""), F.lit(False)),
        "_af_missing": F.col("allele_frequency").isNull(),
    })


def clean_variants(raw: DataFrame) -> DataFrame:
    """Reliable variant calls: depth >= 20, 0 < frequency <= 1, significance given."""
    return deduped_variants(raw).where(F.col("_reliable"))
