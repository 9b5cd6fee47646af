"""Defaults shared by the jobs: reference date, null tokens, rule vocabularies."""

from __future__ import annotations

import datetime

# Date against which ages, current orders and future birth dates are judged.
AS_OF = datetime.date(2026, 4, 25)

# Text values that CSV-style sources treat as missing (pandas' default NA tokens).
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Accepted date layouts, tried in this order; the first that fits wins.
DATE_PATTERNS = (
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "d-M-yyyy"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
)

# Note categories and the keywords that signal them, highest priority first;
# a note matching none of them is "Other".
NOTE_KEYWORDS = (
    ("Admission", ("admitting", "admission", "admit", "presenting complaint",
                   "chief complaint", "history of present illness")),
    ("Discharge", ("discharge", "discharged", "discharge summary",
                   "discharge instructions")),
    ("Progress", ("progress", "daily note", "follow-up", "soap note", "subjective",
                  "assessment and plan", "problem list")),
    ("Surgical", ("operative", "surgical", "procedure note", "pre-op", "post-op",
                  "intraoperative", "anaesthesia", "anesthesia")),
    ("Consultation", ("consultation", "consult", "specialist review", "referred")),
    ("Lab Review", ("lab results review", "laboratory", "lab report", "pathology",
                    "microbiology", "radiology", "imaging report")),
)
OTHER_CATEGORY = "Other"
NOTE_LABELS = tuple(c for c, _ in NOTE_KEYWORDS) + (OTHER_CATEGORY,)

# Clinical significance classes of variant calls, as written by the labs.
SIGNIFICANCE_CLASSES = ("Pathogenic", "Likely Pathogenic", "Uncertain Significance",
                        "Likely Benign", "Benign")
PATHOGENIC_CLASSES = ("Pathogenic", "Likely Pathogenic")

# Age bands: left-closed edges in years and their labels.
AGE_BAND_EDGES = (0, 18, 35, 50, 65, 80, 120)
AGE_BAND_LABELS = ("0-17", "18-34", "35-49", "50-64", "65-79", "80+")

# Variant reliability thresholds.
MIN_READ_DEPTH = 20

# High-risk cohort: HbA1c strictly above this value.
HBA1C_THRESHOLD = 7.0

# Tests followed over time per patient.
TREND_TESTS = ("hba1c", "creatinine")

# Anomaly types and severities.
A1 = ("A1_impossible_age", "high")
A2 = ("A2_age_diagnosis_mismatch", "medium")
A3 = ("A3_critical_lab_value", "critical")
A4 = ("A4_conflicting_medication_orders", "high")
A5 = ("A5_genomics_chromosome_mismatch", "medium")
ANOMALY_TYPES = (A1[0], A2[0], A3[0], A4[0], A5[0])

# Lookups (lab ranges, genes, chapters) are small tables; above this
# many rows they are joined instead of broadcast or compiled into expressions.
LOOKUP_ROW_LIMIT = 2000
