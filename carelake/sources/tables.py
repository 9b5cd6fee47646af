"""Raw source readers.

Every raw reader adds two internal columns:

* ``_arrival``: a struct ``(file, block, pos)`` that sorts rows in file order
  (file path, then position in the file).  "First" always means smallest
  ``_arrival``.
* ``_source_file``: the base name of the file the row came from.

Parquet rows take their position from the file's row index.  Text formats
have no row index, so their position is the split start plus an id that
grows within each split.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARRIVAL = "_arrival"
SOURCE_FILE = "_source_file"
INTERNAL = (ARRIVAL, SOURCE_FILE)
_HEADERS_AT_ONCE = 16

RAW_TABLES = ("alpha_patients", "beta_patients", "lab_results", "diagnoses",
              "medications", "clinical_notes", "variants")
LOOKUP_TABLES = ("lab_ranges", "gene_reference", "icd10_chapters")

# Column layouts of the text-only sources, used when they arrive as CSV or JSON.
FLAT_PATIENT_COLUMNS = ("patient_id", "first_name", "last_name", "date_of_birth", "sex",
                        "blood_group", "admission_dt", "discharge_dt", "contact_phone",
                        "contact_email", "site")
DIAGNOSIS_COLUMNS = ("diagnosis_id", "patient_id", "icd10_code", "description",
                     "diagnosis_date", "diagnosing_physician", "is_primary", "notes",
                     "severity", "status")
MEDICATION_COLUMNS = ("medication_id", "patient_id", "medication_name", "dosage", "route",
                      "frequency", "start_date", "end_date", "prescribing_physician",
                      "status")
NOTE_COLUMNS = ("note_id", "patient_id", "note_category", "expected_category", "note_date",
                "author", "word_count", "is_addendum")

LAB_COLUMNS = ("lab_result_id", "patient_ref", "test_name", "test_value", "test_unit", "collection_date",
               "ordering_physician", "site_name")
VARIANT_COLUMNS = ("variant_id", "patient_ref", "gene", "chromosome", "position", "ref_allele", "alt_allele",
                   "variant_type", "allele_frequency", "read_depth", "clinical_significance", "sample_date",
                   "sequencing_platform")
# Columns that are not text.
_COLUMN_TYPES = {"test_value": "double", "position": "long", "allele_frequency": "double", "read_depth": "long"}

NESTED_PATIENT_SCHEMA = T.StructType([
    T.StructField("patientID", T.StringType()),
    T.StructField("name", T.StructType([T.StructField("given", T.StringType()),
                                        T.StructField("family", T.StringType())])),
    T.StructField("birthDate", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("bloodType", T.StringType()),
    T.StructField("encounter", T.StructType([
        T.StructField("admissionDate", T.StringType()),
        T.StructField("dischargeDate", T.StringType()),
        T.StructField("facility", T.StringType())])),
    T.StructField("contact", T.StructType([T.StructField("phone", T.StringType()),
                                           T.StructField("email", T.StringType())])),
])


RAW_COLUMNS = {
    "alpha_patients": FLAT_PATIENT_COLUMNS,
    "beta_patients": tuple(NESTED_PATIENT_SCHEMA.names),
    "lab_results": LAB_COLUMNS,
    "diagnoses": DIAGNOSIS_COLUMNS,
    "medications": MEDICATION_COLUMNS,
    "clinical_notes": NOTE_COLUMNS,
    "variants": VARIANT_COLUMNS,
}


def table_path(source_dir: str, name: str) -> str:
    """Location of table `name` inside a directory of Parquet tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def _with_parquet_arrival(df: DataFrame) -> DataFrame:
    return df.withColumns({
        ARRIVAL: F.struct(F.col("_metadata.file_path").alias("file"),
                          F.lit(0).cast("long").alias("block"),
                          F.col("_metadata.row_index").alias("pos")),
        SOURCE_FILE: F.col("_metadata.file_name"),
    })


def _with_text_arrival(df: DataFrame) -> DataFrame:
    return df.withColumns({
        ARRIVAL: F.struct(F.col("_metadata.file_path").alias("file"),
                          F.col("_metadata.file_block_start").alias("block"),
                          F.monotonically_increasing_id().alias("pos")),
        SOURCE_FILE: F.col("_metadata.file_name"),
    })


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Typed Parquet scan with arrival order and source file name."""
    return _with_parquet_arrival(spark.read.parquet(path))


def with_all_columns(df: DataFrame, name: str) -> DataFrame:
    """Raw table `name` with every column it may have; those it lacks are null."""
    def kind(column: str):
        return NESTED_PATIENT_SCHEMA[column].dataType if name == "beta_patients" else _COLUMN_TYPES.get(column, "string")
    there = set(df.columns)
    return df.withColumns({c: F.lit(None).cast(kind(c)) for c in RAW_COLUMNS.get(name, ()) if c not in there})


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Raw table `name` from a directory of Parquet tables; columns it lacks are null."""
    return with_all_columns(scan_parquet(spark, table_path(source_dir, name)), name)


def _string_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def _files_by_header(spark: SparkSession, path: str, options: dict) -> dict[tuple[str, ...], list[str]]:
    """The CSV files under `path`, grouped by the columns that their headers name.

    Only file names and first lines are read, many files at a time.
    """
    names = [r["path"] for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .where("length > 0").select("path").orderBy("path").toLocalIterator()]
    with ThreadPoolExecutor(_HEADERS_AT_ONCE) as pool:
        headers = list(pool.map(lambda name: tuple(spark.read.options(**options).csv(name).columns), names))
    groups: dict[tuple[str, ...], list[str]] = {}
    for name, header in zip(names, headers):
        groups.setdefault(header, []).append(name)
    return groups


def scan_csv(spark: SparkSession, path: str, columns, multiline: bool = True) -> DataFrame:
    """Headered CSV with every column read as text, nothing inferred.

    Columns are found by their name in each file's own header, in any order; one that
    a file lacks is null there and others are left out.

    Quotes are escaped by doubling; quoted fields may span lines (set
    `multiline=False` for files known to have none, which keeps them
    splittable).  Empty fields become null; other missing-value tokens stay
    text for the cleaning rules to decide.
    """
    options = {"header": True, "escape": '"', "multiLine": multiline, "lineSep": "\n", "mode": "FAILFAST"}
    parts = []
    for header, files in _files_by_header(spark, path, options).items():
        df = spark.read.options(**options).schema(_string_schema(header)).csv(files)
        there = set(header)
        parts.append(_with_text_arrival(df).select(
            *[F.col(f"`{c}`") if c in there else F.lit(None).cast("string").alias(c) for c in columns], ARRIVAL, SOURCE_FILE))
    if not parts:
        return _with_text_arrival(spark.read.schema(_string_schema(columns)).options(**options).csv(path))
    return reduce(DataFrame.unionByName, parts)


def scan_json_records(spark: SparkSession, path: str, columns,
                      multiline: bool = True) -> DataFrame:
    """JSON records (an array per file, or JSON Lines) with all values as text."""
    df = (spark.read.schema(_string_schema(columns)).option("multiLine", multiline)
          .option("mode", "FAILFAST").json(path))
    return _with_text_arrival(df)


def scan_nested_json(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Nested-site patient records (an array per file, or JSON Lines)."""
    df = (spark.read.schema(NESTED_PATIENT_SCHEMA).option("multiLine", multiline)
          .option("mode", "FAILFAST").json(path))
    return _with_text_arrival(df)


LAB_RANGE_FIELDS = ("unit", "normal_low", "normal_high", "critical_low", "critical_high")


def scan_lab_ranges_json(spark: SparkSession, path: str) -> DataFrame:
    """Lab ranges from a JSON object keyed by test name; bounds keep the text
    they are written with (70, 3.0)."""
    fields = ", ".join(f"{f} string" for f in LAB_RANGE_FIELDS)
    doc = spark.read.text(path, wholetext=True)
    m = doc.select(F.explode(F.from_json("value", f"map<string, struct<{fields}>>")))
    return m.select(F.col("key").alias("test_name"), *[F.col(f"value.{f}").alias(f)
                                                       for f in LAB_RANGE_FIELDS])


def scan_gene_reference_json(spark: SparkSession, path: str) -> DataFrame:
    """Genes of interest from a JSON object keyed by gene symbol."""
    doc = spark.read.text(path, wholetext=True)
    m = doc.select(F.explode(F.from_json(
        "value", "map<string, struct<full_name string, associated_cancers array<string>, "
                 "chromosome string>>")))
    return m.select(F.col("key").alias("gene"), "value.full_name", "value.associated_cancers",
                    "value.chromosome")


def scan_icd_chapters_csv(spark: SparkSession, path: str) -> DataFrame:
    """Chapter ranges from CSV (code_range, chapter_name) with their file-order priority."""
    df = scan_csv(spark, path, ("code_range", "chapter_name"))
    return df.withColumn("ordinal", F.col(ARRIVAL)).drop(ARRIVAL, SOURCE_FILE)


def read_lab_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reference ranges per test; bounds kept as written, plus numeric copies."""
    df = spark.read.parquet(table_path(source_dir, "lab_ranges"))
    return lab_ranges_numeric(df)


def lab_ranges_numeric(df: DataFrame) -> DataFrame:
    """Add double versions (`*_v`) of the four textual bounds."""
    bounds = ("normal_low", "normal_high", "critical_low", "critical_high")
    return df.withColumns({f"{b}_v": F.col(b).try_cast("double") for b in bounds})


def read_gene_reference(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "gene_reference"))


def read_icd_chapters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chapter ranges with `ordinal`, their priority (file order)."""
    df = scan_parquet(spark, table_path(source_dir, "icd10_chapters"))
    return df.withColumn("ordinal", F.col(ARRIVAL)).drop(ARRIVAL, SOURCE_FILE)
