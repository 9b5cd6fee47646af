"""The batch lake job: raw sources -> refined zone -> consumption zone.

Layout under a lake folder::

    refined/patients, refined/lab_results (partitioned by test_name),
    refined/diagnoses, refined/medications, refined/clinical_notes,
    refined/variants, refined/_manifest
    consumption/<seven product tables>, consumption/_manifest
    quality/report.json (one document), quality/lines (JSON lines)

`publish_lake` builds each run in a folder of its own and then adds the run to a
log.  Readers ask the log for the latest finished run, so nobody sees a lake that
is half written, and a run that fails leaves the one before in place.

Every write replaces its target, so a rerun or a restart after a failure
leaves exactly one copy of every row.  The consumption zone is computed
from the refined zone read back from storage, which also cuts the lineage
of the cleaning plans.
"""

from __future__ import annotations

import datetime
import uuid
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.linking import flag_orphans
from carelake.operators.membership import files_with, key_index
from carelake.plans import analytics, anomalies, cleaning, quality
from carelake.plans.tables import SourceTables
from carelake.sources import sinks
from carelake.sources.tables import SOURCE_FILE

REFINED_FACTS = {
    "lab_results": ("labs", cleaning.LAB_COLUMNS),
    "diagnoses": ("diagnoses", cleaning.DIAGNOSIS_COLUMNS),
    "medications": ("medications", cleaning.MEDICATION_COLUMNS),
    "clinical_notes": ("notes", cleaning.NOTE_COLUMNS),
    "variants": ("variants", cleaning.VARIANT_COLUMNS),
}
PARTITIONS = {"lab_results": "test_name"}
REFINED_TABLES = ("patients",) + tuple(REFINED_FACTS)
LAB_SCHEMA = ("lab_result_id string, patient_id string, test_name string, test_value double, "
              "test_unit string, collection_date date, ordering_physician string, "
              "site_name string")
LOG_SCHEMA = "zone string, table string, rows bigint, written_at timestamp"
CONSUMPTION_TABLES = ("patient_summary", "lab_statistics", "diagnosis_frequency",
                      "variant_hotspots", "high_risk_patients", "anomaly_flags",
                      "classified_notes")


def refined_fact(t: SourceTables, table: str, patients: DataFrame | None = None) -> DataFrame:
    """A cleaned fact table with ``orphan_record`` and ``_source_file``.

    `patients` may name stored patients, which saves cleaning them again.
    """
    attr, columns = REFINED_FACTS[table]
    df = getattr(t, attr).select(*columns, SOURCE_FILE)
    return flag_orphans(df, t.patients if patients is None else patients).select(*columns, "orphan_record", SOURCE_FILE)


def refined_schemas(t: SourceTables) -> dict:
    """Schemas of the refined tables (plans are analysed, nothing runs)."""
    out = {"patients": t.patients.schema}
    out.update({table: refined_fact(t, table).schema for table in REFINED_FACTS})
    return out


def _now() -> datetime.datetime:
    return datetime.datetime.now(datetime.UTC)


def write_refined(t: SourceTables, lake_dir: str) -> dict[str, datetime.datetime]:
    """Write the unified patients and the five orphan-flagged fact tables; returns
    when each was written."""
    base = f"{lake_dir.rstrip('/')}/refined"
    sinks.write_table(t.patients, f"{base}/patients")
    written = {"patients": _now()}
    patients = sinks.read_table(t.spark, f"{base}/patients", t.patients.schema)
    for table in REFINED_FACTS:
        sinks.write_table(refined_fact(t, table, patients), f"{base}/{table}",
                          partition_by=PARTITIONS.get(table))
        written[table] = _now()
    return written


def _source_tables(spark: SparkSession, source: str | SourceTables, as_of=None) -> SourceTables:
    """Tables of a folder, or those given."""
    return SourceTables(spark, source, as_of) if isinstance(source, str) else source


@dataclass
class RefinedTables:
    """The refined zone read back, with the lookups of the source tables."""

    sources: SourceTables
    lake_dir: str

    @cached_property
    def _schemas(self) -> dict:
        return refined_schemas(self.sources)

    def _read(self, name: str) -> DataFrame:
        return sinks.read_table(self.sources.spark, f"{self.lake_dir.rstrip('/')}/refined/{name}",
                                self._schemas[name], PARTITIONS.get(name))

    @property
    def patients(self) -> DataFrame:
        return self._read("patients")

    @property
    def labs(self) -> DataFrame:
        return self._read("lab_results")

    @property
    def diagnoses(self) -> DataFrame:
        return self._read("diagnoses")

    @property
    def medications(self) -> DataFrame:
        return self._read("medications")

    @property
    def notes(self) -> DataFrame:
        return self._read("clinical_notes")

    @property
    def variants(self) -> DataFrame:
        return self._read("variants")

    @property
    def lab_ranges(self) -> DataFrame:
        return self.sources.lab_ranges

    @property
    def gene_reference(self) -> DataFrame:
        return self.sources.gene_reference

    @property
    def icd10_chapters(self) -> DataFrame:
        return self.sources.icd10_chapters


def consumption_tables(r, as_of=None) -> dict[str, DataFrame]:
    """The seven product tables computed from refined (or cleaned) tables."""
    trends = analytics.lab_trends(r.labs)
    return {
        "patient_summary": analytics.patient_summary(r.patients),
        "lab_statistics": analytics.lab_statistics(r.labs, r.lab_ranges, trends),
        "diagnosis_frequency": analytics.diagnosis_frequency(r.diagnoses, r.patients,
                                                             r.icd10_chapters),
        "variant_hotspots": analytics.variant_hotspots(r.variants),
        "high_risk_patients": analytics.high_risk_patients(r.labs, r.variants, r.patients),
        "anomaly_flags": anomalies.anomaly_flags(r.patients, r.labs, r.diagnoses,
                                                 r.medications, r.variants, r.lab_ranges,
                                                 r.gene_reference, as_of),
        "classified_notes": analytics.classified_notes(r.notes),
    }


def write_consumption(t: SourceTables, lake_dir: str) -> dict[str, datetime.datetime]:
    """Write the seven product tables from the refined zone; returns when each was written."""
    written = {}
    for name, df in consumption_tables(RefinedTables(t, lake_dir), t.as_of).items():
        sinks.write_table(df, f"{lake_dir.rstrip('/')}/consumption/{name}")
        written[name] = _now()
    return written


def refresh_consumption(spark: SparkSession, lake_dir: str, source: str | SourceTables, as_of=None) -> DataFrame:
    """Rebuild the consumption zone from the refined zone; return its manifest."""
    write_consumption(_source_tables(spark, source, as_of), lake_dir)
    return sinks.write_manifest(spark, f"{lake_dir.rstrip('/')}/consumption", CONSUMPTION_TABLES)


def _build(t: SourceTables, lake_dir: str) -> tuple[DataFrame, DataFrame]:
    """Writes both zones and the quality report; returns the report and a log of the tables.

    The quality counters are plain aggregates over the cleaned tables, so they
    stay exact when tasks run again after a lost executor.
    """
    zones = {"refined": write_refined(t, lake_dir)}
    report = quality.write_quality_report(quality.quality_report(t), f"{lake_dir}/quality")
    manifest = sinks.write_manifest(t.spark, f"{lake_dir}/refined", REFINED_TABLES)
    zones["consumption"] = write_consumption(t, lake_dir)
    manifest = manifest.unionByName(sinks.write_manifest(t.spark, f"{lake_dir}/consumption", CONSUMPTION_TABLES))
    times = t.spark.createDataFrame([(zone, table, at) for zone, tables in zones.items() for table, at in tables.items()],
                                    LOG_SCHEMA.replace("rows bigint, ", ""))
    rows = manifest.groupBy("zone", "table").agg(F.sum("rows").alias("rows"))
    log = times.join(rows, ["zone", "table"], "left").select("zone", "table", F.coalesce("rows", F.lit(0)).alias("rows"), "written_at")
    return report, log


def build_lake(spark: SparkSession, source: str | SourceTables, lake_dir: str, as_of=None) -> DataFrame:
    """Run the whole batch job and return the quality report as written.

    `source` is a folder of raw Parquet tables, or tables from files of other formats.
    """
    return _build(_source_tables(spark, source, as_of), lake_dir.rstrip("/"))[0]


def publish_lake(spark: SparkSession, source: str | SourceTables, lake_dir: str, as_of=None) -> DataFrame:
    """Builds a new run of the lake next to earlier ones, then makes it the current one.

    Returns the run's log: zone, table, rows as stored and written_at per table.
    """
    lake_dir = lake_dir.rstrip("/")
    run = f"{_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    _, log = _build(_source_tables(spark, source, as_of), f"{lake_dir}/runs/{run}")
    # One file, which appears as a whole once it is complete.
    log.withColumn("run", F.lit(run)).coalesce(1).write.mode("append").parquet(f"{lake_dir}/run_log")
    return run_log(spark, lake_dir).where(F.col("run") == run).drop("run")


def run_log(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every table that finished runs wrote, with the name of the run."""
    return spark.read.schema(f"{LOG_SCHEMA}, run string").parquet(f"{lake_dir.rstrip('/')}/run_log")


def current_lake(spark: SparkSession, lake_dir: str) -> str:
    """Folder of the latest finished run, with its zones inside."""
    run = run_log(spark, lake_dir).agg(F.max("run")).first()[0]
    return f"{lake_dir.rstrip('/')}/runs/{run}"


def stored_loads(spark: SparkSession, path: str) -> set[str]:
    """Names of the loads that a table consists of; reads no data."""
    try:
        return {r["load"] for r in spark.read.parquet(path).select("load").distinct().collect()}
    except Exception as e:  # nothing stored yet
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return set()
        raise


def _index_loads(spark: SparkSession, refined_path: str) -> None:
    """Indexes the files of loads that are not in the index yet, such as one whose
    merge was cut off after its rows were written."""
    index = f"{refined_path}/_key_index"
    for load in sorted(stored_loads(spark, refined_path) - stored_loads(spark, index)):
        rows = spark.read.schema(LAB_SCHEMA).parquet(f"{refined_path}/load={load}").select(
            "lab_result_id", F.lit(load).alias("load"), F.col("_metadata.file_path").alias("file"))
        sinks.write_table(key_index(rows, "lab_result_id", ["load", "file"]), index, mode="append")


def _add_load(rows: DataFrame, refined_path: str) -> int:
    """Writes rows as a new load; returns their number."""
    path = f"{refined_path}/load={_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    sinks.write_table(rows, path, partition_by="test_name")
    return sinks.read_table(rows.sparkSession, path, LAB_SCHEMA).count()


def merge_into_refined(spark: SparkSession, batch_raw: DataFrame, refined_path: str) -> int:
    """Merge a batch of raw lab results into a refined lab table.

    The batch is cleaned by the lab rules (keep-first within the batch);
    ids already stored (null counting as one id) keep their stored row, and
    only new ids are added, as a load partitioned by test name.  Stored files are
    never rewritten, and merging the same batch again adds nothing.  An index of
    the ids in each file tells which files have to be read at all.
    Returns the number of rows added.
    """
    clean = cleaning.public(cleaning.clean_labs(batch_raw), cleaning.LAB_COLUMNS).persist()
    _index_loads(spark, refined_path)
    fresh = clean
    if stored_loads(spark, refined_path):
        files = files_with(spark.read.parquet(f"{refined_path}/_key_index"), clean, "lab_result_id")
        if files:
            stored = stored_ids(spark, files)
            fresh = clean.join(stored, clean["lab_result_id"].eqNullSafe(stored["lab_result_id"]), "left_anti")
    added = _add_load(fresh, refined_path)
    _index_loads(spark, refined_path)
    clean.unpersist()
    return added


def stored_ids(spark: SparkSession, files: list[str]) -> DataFrame:
    """Lab result ids in some files of a refined table, named as `_metadata.file_path` does."""
    return spark.read.schema("lab_result_id string").parquet(*map(unquote, files)).select("lab_result_id")


def read_refined_labs(spark: SparkSession, refined_path: str) -> DataFrame:
    """The rows of a refined lab table that batches were merged into."""
    return sinks.read_table(spark, refined_path, LAB_SCHEMA, "test_name").select(*cleaning.LAB_COLUMNS)


def initial_load(batch_raw: DataFrame, refined_path: str) -> None:
    """Create the refined lab table from a first raw batch."""
    clean = cleaning.public(cleaning.clean_labs(batch_raw), cleaning.LAB_COLUMNS)
    _add_load(clean, refined_path)
