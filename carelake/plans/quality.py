"""Data-quality report: rows in, rows out and issue counters per raw source.

Counters are defined in `counter_specs` and computed as plain aggregates over
the cleaned tables (`quality_report`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.plans import cleaning
from carelake.plans.tables import SourceTables

REPORT_SCHEMA = "dataset string, rows_in bigint, rows_out bigint, issues map<string,bigint>"


def counter_specs() -> dict[str, tuple[str, dict]]:
    """dataset -> (cleaned frame attribute, {counter: aggregate}).

    ``_kept`` counts rows after dedup; for variants ``_ok`` counts reliable
    calls.  Every counter is taken after dedup.
    """
    def n():
        return F.count(F.lit(1))

    def patients():
        return {"_kept": n(),
                "discharge_before_admission_nulled": F.count_if("_discharge_nulled"),
                "nulls_handled": F.count_if("_sex_missing")}
    return {
        "alpha_patients": ("alpha", patients()),
        "beta_patients": ("beta", patients()),
        "lab_results": ("labs", {
            "_kept": n(), "negative_test_values_nulled": F.count_if("_value_nonpos"),
            "nulls_handled": F.count_if(F.col("test_value").isNull())}),
        "diagnoses": ("diagnoses", {
            "_kept": n(), "nulls_handled": F.count_if(F.col("patient_id").isNull())
            + F.count_if(F.col("icd10_code").isNull())}),
        "medications": ("medications", {
            "_kept": n(), "end_before_start_nulled": F.count_if("_end_nulled"),
            "nulls_handled": F.count_if(F.col("medication_name").isNull()
                                        | F.col("patient_id").isNull())}),
        "clinical_notes": ("notes", {
            "_kept": n(), "nulls_handled": F.count_if(F.col("patient_id").isNull()
                                                      | F.col("note_category").isNull())}),
        "variants": ("variants_deduped", {
            "_kept": n(), "_ok": F.count_if("_reliable"),
            "low_read_depth_filtered": F.count_if("_low_depth"),
            "invalid_allele_frequency_filtered": F.count_if("_bad_af"),
            "missing_clinical_significance_filtered": F.count_if("_no_sig"),
            "nulls_handled": F.count_if(F.col("read_depth").isNull())
            + F.count_if("_af_missing")}),
    }


def _issues(dataset: str, rows_in, get) -> tuple[object, object]:
    """(rows_out, ordered issue pairs) from counter values fetched with `get`."""
    kept = get("_kept")
    pairs = [("duplicates_removed", rows_in - kept)]
    spec = counter_specs()[dataset][1]
    if dataset == "variants":
        ok = get("_ok")
        pairs += [(k, get(k)) for k in ("low_read_depth_filtered",
                                         "invalid_allele_frequency_filtered",
                                         "missing_clinical_significance_filtered")]
        pairs += [("unreliable_calls_filtered", kept - ok), ("reliable_calls_retained", ok),
                  ("nulls_handled", get("nulls_handled"))]
        return ok, pairs
    pairs += [(k, get(k)) for k in spec if not k.startswith("_")]
    return kept, pairs


def quality_report(t: SourceTables) -> DataFrame:
    """One record per source: dataset, rows_in, rows_out, issues (name -> count).

    ``duplicates_removed`` is rows in minus distinct record ids; the other
    counters count rows kept after dedup.  Each source is one aggregate over
    its cleaned rows plus a raw row count.
    """
    out = []
    for dataset, (attr, spec) in counter_specs().items():
        agg = getattr(t, attr).agg(*[e.alias(k) for k, e in spec.items()])
        rows_in = t.raw(dataset).select(F.count(F.lit(1))).scalar()
        rows_out, pairs = _issues(dataset, rows_in, F.col)
        out.append(agg.select(
            F.lit(dataset).alias("dataset"), rows_in.cast("long").alias("rows_in"),
            rows_out.cast("long").alias("rows_out"),
            F.create_map(*[x for k, v in pairs for x in (F.lit(k), v.cast("long"))])
            .alias("issues")))
    return reduce(DataFrame.unionByName, out)


def quality_overview(report: DataFrame) -> DataFrame:
    """Rows in, rows out, duplicates and nulls per source; absent counters are 0."""
    def counter(k):
        return F.coalesce(F.try_element_at("issues", F.lit(k)), F.lit(0)).cast("long")
    return report.select("dataset", "rows_in", "rows_out",
                         counter("duplicates_removed").alias("duplicates"),
                         counter("nulls_handled").alias("nulls"))


def write_quality_report(report: DataFrame, folder: str) -> DataFrame:
    """Write the report as ``report.json`` (one document) and ``lines`` (one
    JSON object per dataset, with the time it was processed); return the rows read
    back from the lines."""
    from carelake.sources import sinks
    sinks.write_json_lines(report.withColumn("processed_at", F.current_timestamp()), f"{folder}/lines")
    written = report.sparkSession.read.schema(REPORT_SCHEMA).json(f"{folder}/lines")
    sinks.write_json_document(written, f"{folder}/report.json", key="datasets")
    return written
