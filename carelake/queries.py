"""Named queries over a directory of raw source tables.

Each function takes a SparkSession and the directory holding the raw
Parquet tables (``<name>.parquet`` per table) and returns a lazy DataFrame
with the published columns.  Reference date: ``carelake.config.AS_OF``.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from carelake.plans import (
    analytics,
    anomalies,
    audits,
    cleaning,
    distributions,
    identity,
    laboratories,
    lake,
    longitudinal,
    medications,
    notes_model,
    patients,
    quality,
    release,
)
from carelake.plans.tables import SourceTables
from carelake.session import new_work_path
from carelake.sources import sinks
from carelake.sources.tables import LOOKUP_TABLES, RAW_TABLES, table_path


def _t(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables(spark, source_dir)


# ---------------------------------------------------------------- cleaning

def clean_patients_flat(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.public(_t(spark, source_dir).alpha, cleaning.PATIENT_COLUMNS)


def clean_patients_nested(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.public(_t(spark, source_dir).beta, cleaning.PATIENT_COLUMNS)


def clean_labs(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Cleaned lab results, written to the refined zone partitioned by test
    name (replacing earlier output) and read back."""
    lake_dir = lake_dir or new_work_path(spark, "lake")
    path = f"{lake_dir}/refined/lab_results"
    labs = cleaning.public(_t(spark, source_dir).labs, cleaning.LAB_COLUMNS)
    sinks.write_table(labs, path, partition_by="test_name")
    return sinks.read_table(spark, path, labs.schema, "test_name").select(*cleaning.LAB_COLUMNS)


def clean_diagnoses(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.public(_t(spark, source_dir).diagnoses, cleaning.DIAGNOSIS_COLUMNS)


def clean_medications(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.public(_t(spark, source_dir).medications, cleaning.MEDICATION_COLUMNS)


def clean_notes(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.public(_t(spark, source_dir).notes, cleaning.NOTE_COLUMNS)


def clean_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.public(_t(spark, source_dir).variants, cleaning.VARIANT_COLUMNS)


def unify_patients(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Unified patients, written to the refined zone and read back."""
    lake_dir = lake_dir or new_work_path(spark, "lake")
    path = f"{lake_dir}/refined/patients"
    sinks.write_table(_t(spark, source_dir).patients, path)
    return spark.read.parquet(path)


def pii_split_patients(spark: SparkSession, source_dir: str,
                       lake_dir: str | None = None) -> DataFrame:
    """Patients without direct identifiers; the identifiers go to a separate
    restricted table (``restricted/patient_identifiers``) keyed by site and id."""
    lake_dir = lake_dir or new_work_path(spark, "lake")
    analytic, restricted = patients.pii_split(_t(spark, source_dir).patients)
    sinks.write_table(restricted, f"{lake_dir}/restricted/patient_identifiers")
    sinks.write_table(analytic, f"{lake_dir}/refined/patients_deidentified")
    return spark.read.parquet(f"{lake_dir}/refined/patients_deidentified")


def link_facts(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Orphan flags of every fact record; the five fact tables are written to
    the refined zone with ``orphan_record`` and ``_source_file``, and the
    result is read from them."""
    lake_dir = lake_dir or new_work_path(spark, "lake")
    t = _t(spark, source_dir)
    lake.write_refined(t, lake_dir)
    return patients.link_facts_from_refined(spark, f"{lake_dir}/refined",
                                            lake.refined_schemas(t))


def orphan_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return patients.orphan_rates(patients.link_facts(t.facts(), t.patients))


def quality_report(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """The quality report, written as one JSON document and as JSON lines,
    read back from the lines."""
    lake_dir = lake_dir or new_work_path(spark, "lake")
    return quality.write_quality_report(quality.quality_report(_t(spark, source_dir)),
                                        f"{lake_dir}/quality")


def quality_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.quality_overview(quality.quality_report(_t(spark, source_dir)))


# ---------------------------------------------------------------- products

def patient_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.patient_summary(_t(spark, source_dir).patients)


def demographics_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.demographics_crosstab(_t(spark, source_dir).patients)


def length_of_stay_by_site(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.length_of_stay_by_site(_t(spark, source_dir).patients)


def lab_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.lab_trends(_t(spark, source_dir).labs)


def lab_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return analytics.lab_statistics(t.labs, t.lab_ranges, analytics.lab_trends(t.labs))


def lab_statistics_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return analytics.lab_statistics(t.labs, t.lab_ranges, analytics.lab_trends(t.labs),
                                    exact=False)


def lab_statistics_stacked(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    trends = analytics.lab_trends(t.labs)
    stats = analytics.lab_statistics(t.labs, t.lab_ranges, trends)
    return analytics.lab_statistics_stacked(stats, trends)


def top_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_tests(_t(spark, source_dir).labs)


def lab_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return analytics.lab_monthly_summary(t.labs, t.lab_ranges)


def test_name_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return analytics.test_name_catalog(t.labs, t.lab_ranges)


def diagnosis_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return analytics.diagnosis_frequency(t.diagnoses, t.patients, t.icd10_chapters)


def diagnosis_frequency_letter_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return analytics.diagnosis_frequency(t.diagnoses, t.patients, t.icd10_chapters,
                                         mode="letter")


def chapter_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return analytics.chapter_ranking(
        analytics.diagnosis_frequency(t.diagnoses, t.patients, t.icd10_chapters))


def icd_code_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return analytics.icd_code_catalog(t.diagnoses, t.icd10_chapters)


def chapter_patients_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return analytics.chapter_patients_approx(t.diagnoses, t.icd10_chapters)


def chapter_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return analytics.chapter_cooccurrence(t.diagnoses, t.icd10_chapters)


def variant_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.variant_hotspots(_t(spark, source_dir).variants)


def variant_gene_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.variant_gene_summary(_t(spark, source_dir).variants)


def pathogenic_carriers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return analytics.pathogenic_carriers(t.variants, t.patients)


def variant_depth_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.variant_depth_grid(_t(spark, source_dir).variants)


def high_risk_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return analytics.high_risk_patients(t.labs, t.variants, t.patients)


def high_risk_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    cohort = analytics.high_risk_patients(t.labs, t.variants, t.patients)
    return analytics.high_risk_lineage(t.labs, t.variants, cohort)


def classified_notes(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.classified_notes(_t(spark, source_dir).notes)


def classifier_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.classifier_accuracy(
        analytics.classified_notes(_t(spark, source_dir).notes))


# ---------------------------------------------------------------- anomalies

def anomaly_impossible_age(spark: SparkSession, source_dir: str) -> DataFrame:
    return anomalies.impossible_age(_t(spark, source_dir).patients)


def anomaly_age_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return anomalies.age_diagnosis_mismatch(t.patients, t.diagnoses)


def anomaly_critical_lab(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return anomalies.critical_lab(t.labs, t.lab_ranges).select(*anomalies.ANOMALY_COLUMNS)


def anomaly_medication_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    return anomalies.medication_overlap(_t(spark, source_dir).medications)


def anomaly_chromosome(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return anomalies.chromosome_mismatch(t.variants, t.gene_reference)


def _flags(t: SourceTables) -> DataFrame:
    return anomalies.anomaly_flags(t.patients, t.labs, t.diagnoses, t.medications, t.variants,
                                   t.lab_ranges, t.gene_reference)


def anomaly_flags(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """All anomaly flags, written to the consumption zone and read back."""
    lake_dir = lake_dir or new_work_path(spark, "lake")
    path = f"{lake_dir}/consumption/anomaly_flags"
    sinks.write_table(_flags(_t(spark, source_dir)), path)
    return spark.read.parquet(path)


def anomaly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return anomalies.anomaly_counts(_flags(_t(spark, source_dir)))


# ---------------------------------------------------------------- distributions

def age_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return distributions.age_histogram(_t(spark, source_dir).patients)


def lab_histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return distributions.lab_histograms(t.labs, t.lab_ranges, analytics.top_tests(t.labs))


def lab_density(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return distributions.lab_density(t.labs, analytics.top_tests(t.labs))


def high_risk_histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return distributions.high_risk_histograms(
        analytics.high_risk_patients(t.labs, t.variants, t.patients))


# ---------------------------------------------------------------- medications, audits

def medication_exposure_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return medications.medication_exposure_days(_t(spark, source_dir).medications)


def active_medication_census(spark: SparkSession, source_dir: str) -> DataFrame:
    return medications.active_medication_census(_t(spark, source_dir).medications)


def duplicate_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_conflicts(_t(spark, source_dir))


def date_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.date_parse_failures(_t(spark, source_dir))


def patient_fact_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.patient_fact_profile(_t(spark, source_dir))


def patient_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.patient_timeline(_t(spark, source_dir))


def _all_labs(t: SourceTables) -> DataFrame:
    return laboratories.all_lab_results(t.labs, t.raw("referral_labs"))


def harmonised_labs(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """All laboratories' results in reference units; converted and set aside results
    are written as two tables."""
    t = _t(spark, source_dir)
    conversions = spark.read.parquet(table_path(source_dir, "unit_conversions"))
    harmonised = laboratories.harmonised_labs(_all_labs(t), t.lab_ranges, conversions)
    lake_dir = lake_dir or new_work_path(spark, "lake")
    return laboratories.write_harmonised(harmonised, f"{lake_dir}/refined/harmonised_labs").select(*laboratories.HARMONISED_COLUMNS)


def lab_critical_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return laboratories.lab_critical_rates(_all_labs(t), t.lab_ranges)


def research_release(spark: SparkSession, source_dir: str, lake_dir: str | None = None, secret: bytes | None = None) -> DataFrame:
    """Patients' histories without identifiers or dates, written as `release/events`; the
    link to patient ids goes to `restricted/patient_tokens`.  Releases made with one
    secret share their tokens; without one, a new secret is used and forgotten."""
    lake_dir = lake_dir or new_work_path(spark, "lake")
    events, links = release.research_release(_t(spark, source_dir), secret or secrets.token_bytes(32))
    sinks.write_table(links, f"{lake_dir}/restricted/patient_tokens")
    sinks.write_table(events, f"{lake_dir}/release/events")
    return spark.read.parquet(f"{lake_dir}/release/events")


def lab_change_after_drug_start(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return longitudinal.lab_change_after_drug_start(t.medications, t.labs)


def patient_record_history(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return longitudinal.patient_record_history(t.raw("alpha_patients"), t.raw("beta_patients"))


# ---------------------------------------------------------------- lake and files

def raw_file_checksums(spark: SparkSession, source_dir: str) -> DataFrame:
    """SHA-256 and size of every file storing the ten input tables."""
    paths = [table_path(source_dir, n) for n in RAW_TABLES + LOOKUP_TABLES]
    return sinks.file_checksums(spark, paths).select("file_name", "size_bytes", "sha256")


def build_lake(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Run the batch job into `lake_dir` (default: a new folder under the
    session's checkpoint folder) and return the quality report."""
    return lake.build_lake(spark, source_dir, lake_dir or new_work_path(spark, "lake"))


def lake_run_log(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Run the batch job as the command does, and return its log of written tables."""
    return lake.publish_lake(spark, source_dir, lake_dir or new_work_path(spark, "lake"))


def refresh_consumption(spark: SparkSession, source_dir: str,
                        lake_dir: str | None = None) -> DataFrame:
    """Rebuild the consumption zone from a lake's refined zone (building the
    refined zone first when no lake folder is given); returns its manifest."""
    if lake_dir is None:
        lake_dir = new_work_path(spark, "lake")
        lake.write_refined(_t(spark, source_dir), lake_dir)
    return lake.refresh_consumption(spark, lake_dir, source_dir)


def zone_manifest(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Manifest of the refined zone (built first when no lake folder is given)."""
    if lake_dir is None:
        lake_dir = new_work_path(spark, "lake")
        lake.write_refined(_t(spark, source_dir), lake_dir)
    return sinks.zone_manifest(spark, f"{lake_dir}/refined", lake.REFINED_TABLES)


def lab_results_for_test(spark: SparkSession, source_dir: str, test: str = "hba1c",
                         lake_dir: str | None = None) -> DataFrame:
    """One test's results read back from the refined lab table (partition
    pruned to that test), with range flags."""
    t = _t(spark, source_dir)
    fact = lake.refined_fact(t, "lab_results")
    if lake_dir is None:
        lake_dir = new_work_path(spark, "lake")
        sinks.write_table(fact, f"{lake_dir}/refined/lab_results", partition_by="test_name")
    refined = sinks.read_table(spark, f"{lake_dir}/refined/lab_results", fact.schema,
                               "test_name")
    return analytics.lab_results_for_test(refined, t.lab_ranges, test)


# ---------------------------------------------------------------- identities, models

def patient_identity_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity.patient_identity_links(_t(spark, source_dir).patients)


def note_category_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return notes_model.note_category_model(_t(spark, source_dir).notes)


def note_category_model_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out accuracy of the learned note model and of the keyword rule."""
    notes = _t(spark, source_dir).notes
    return notes_model.note_model_evaluation(notes, notes_model.note_category_model(notes))
