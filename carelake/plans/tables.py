"""Lazily built raw and cleaned tables of one source directory."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from carelake.plans import cleaning, patients
from carelake.sources import tables as src


class SourceTables:
    """Raw, cleaned and unified frames over a directory of raw Parquet tables.

    Nothing is computed when a property is read: each property is a lazy
    DataFrame, built once per instance so that queries composed from the
    same instance share plan fragments.
    """

    def __init__(self, spark: SparkSession, source_dir: str, as_of=None):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of

    def raw(self, name: str) -> DataFrame:
        return src.read_raw(self.spark, self.source_dir, name)

    @cached_property
    def lab_ranges(self) -> DataFrame:
        return src.read_lab_ranges(self.spark, self.source_dir)

    @cached_property
    def gene_reference(self) -> DataFrame:
        return src.read_gene_reference(self.spark, self.source_dir)

    @cached_property
    def icd10_chapters(self) -> DataFrame:
        return src.read_icd_chapters(self.spark, self.source_dir)

    @cached_property
    def alpha(self) -> DataFrame:
        return cleaning.clean_patients_flat(self.raw("alpha_patients"))

    @cached_property
    def beta(self) -> DataFrame:
        return cleaning.clean_patients_nested(self.raw("beta_patients"))

    @cached_property
    def patients(self) -> DataFrame:
        return patients.unify_patients(self.alpha, self.beta, self.as_of)

    @cached_property
    def labs(self) -> DataFrame:
        return cleaning.clean_labs(self.raw("lab_results"))

    @cached_property
    def diagnoses(self) -> DataFrame:
        return cleaning.clean_diagnoses(self.raw("diagnoses"))

    @cached_property
    def medications(self) -> DataFrame:
        return cleaning.clean_medications(self.raw("medications"))

    @cached_property
    def notes(self) -> DataFrame:
        return cleaning.clean_notes(self.raw("clinical_notes"))

    @cached_property
    def variants_deduped(self) -> DataFrame:
        return cleaning.deduped_variants(self.raw("variants"))

    @cached_property
    def variants(self) -> DataFrame:
        return cleaning.clean_variants(self.raw("variants"))

    def facts(self) -> dict[str, DataFrame]:
        return {"lab_results": self.labs, "diagnoses": self.diagnoses,
                "medications": self.medications, "clinical_notes": self.notes,
                "variants": self.variants}


class DeliveredFiles(SourceTables):
    """Raw tables as delivered files of mixed formats.

    `files` maps each table name to ``(format, path)``: "csv" (headered,
    all text), "json" (records, all text), "nested_json" (nested-site
    patients), "parquet"; lookups also accept "json_map" (an object keyed by
    test or gene) and "csv".  Paths may be files or folders.  Tables that `files` does not
    name are Parquet tables of `source_dir`.
    """

    _CSV_COLUMNS = {"alpha_patients": src.FLAT_PATIENT_COLUMNS,
                    "diagnoses": src.DIAGNOSIS_COLUMNS,
                    "medications": src.MEDICATION_COLUMNS,
                    "clinical_notes": src.NOTE_COLUMNS}

    def __init__(self, spark: SparkSession, files: dict[str, tuple[str, str]], as_of=None, source_dir: str = ""):
        super().__init__(spark, source_dir, as_of)
        self.files = files

    def _file(self, name: str) -> tuple[str, str]:
        return self.files.get(name) or ("parquet", src.table_path(self.source_dir, name))

    def raw(self, name: str) -> DataFrame:
        fmt, path = self._file(name)
        if fmt == "parquet":
            return src.with_all_columns(src.scan_parquet(self.spark, path), name)
        if fmt == "csv":
            return src.scan_csv(self.spark, path, self._CSV_COLUMNS[name])
        if fmt == "json":
            return src.scan_json_records(self.spark, path, self._CSV_COLUMNS[name])
        if fmt == "nested_json":
            return src.scan_nested_json(self.spark, path)
        raise ValueError(f"unknown format {fmt!r} for {name}")

    @cached_property
    def lab_ranges(self) -> DataFrame:
        fmt, path = self._file("lab_ranges")
        df = (src.scan_lab_ranges_json(self.spark, path) if fmt == "json_map"
              else self.spark.read.parquet(path))
        return src.lab_ranges_numeric(df)

    @cached_property
    def gene_reference(self) -> DataFrame:
        fmt, path = self._file("gene_reference")
        return (src.scan_gene_reference_json(self.spark, path) if fmt == "json_map"
                else self.spark.read.parquet(path))

    @cached_property
    def icd10_chapters(self) -> DataFrame:
        fmt, path = self._file("icd10_chapters")
        if fmt == "csv":
            return src.scan_icd_chapters_csv(self.spark, path)
        df = src.scan_parquet(self.spark, path)
        return df.withColumn("ordinal", df[src.ARRIVAL]).drop(*src.INTERNAL)
