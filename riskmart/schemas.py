"""Column groups, constants and table schemas of the score warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight positional fields of a landed score file, in file order.
CATEGORY_FIELDS = ("gender", "race_ethnicity", "parental_education", "lunch_type", "test_preparation_course")
SCORE_FIELDS = ("math_score", "reading_score", "writing_score")
BRONZE_WIDTH = len(CATEGORY_FIELDS) + len(SCORE_FIELDS)

# Natural keys of the two dimensions.
DEMOGRAPHIC_FIELDS = ("gender", "race_ethnicity", "parental_education")
INTERVENTION_FIELDS = ("lunch_type", "test_preparation_course")

# Field text a CSV reader treats as missing, matched exactly and case-sensitively
# (the default missing-value markers of pandas.read_csv). Lower-case "none" is a
# real preparation-course value and is not among them.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Declared maximum lengths, in characters, of warehouse text columns.
CATEGORY_MAX_LENGTH = {
    "gender": 50,
    "race_ethnicity": 50,
    "parental_education": 100,
    "lunch_type": 50,
    "test_preparation_course": 50,
}
SOURCE_FILE_MAX_LENGTH = 255
MODEL_VERSION_MAX_LENGTH = 64
INTERVENTION_NEEDED_MAX_LENGTH = 50

# A student is at risk when the math or the reading score is below this value.
AT_RISK_THRESHOLD = 50
INTERVENTION_MESSAGE = "Math/Reading Support Required"
LABEL_DEFINITION = "MathScore < 50 OR ReadingScore < 50 (WritingScore not included, see comment above)"
MODEL_FEATURE_NAMES = ["Gender", "RaceEthnicity", "ParentalEducation", "LunchType", "TestPreparationCourse"]

# Accepted predicted-risk rate of a plausible model: strictly between these.
PLAUSIBLE_RATE = (0.01, 0.6)

UUID_PATTERN = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$"

DIM_DEMOGRAPHICS = T.StructType([
    T.StructField("demographic_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("race_ethnicity", T.StringType()),
    T.StructField("parental_education", T.StringType()),
])

DIM_INTERVENTIONS = T.StructType([
    T.StructField("intervention_id", T.LongType()),
    T.StructField("lunch_type", T.StringType()),
    T.StructField("test_preparation_course", T.StringType()),
])

FACT_STUDENT_SCORES = T.StructType([
    T.StructField("student_id", T.LongType()),
    T.StructField("demographic_id", T.LongType()),
    T.StructField("intervention_id", T.LongType()),
    T.StructField("math_score", T.IntegerType()),
    T.StructField("reading_score", T.IntegerType()),
    T.StructField("writing_score", T.IntegerType()),
    T.StructField("predicted_risk", T.IntegerType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("load_date", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("model_version", T.StringType()),
])

AT_RISK_REPORT = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("log_date", T.TimestampNTZType()),
    T.StructField("student_id", T.LongType()),
    T.StructField("math_score", T.IntegerType()),
    T.StructField("reading_score", T.IntegerType()),
    T.StructField("intervention_needed", T.StringType()),
])

WAREHOUSE_SCHEMAS = {
    "dim_demographics": DIM_DEMOGRAPHICS,
    "dim_interventions": DIM_INTERVENTIONS,
    "fact_student_scores": FACT_STUDENT_SCORES,
    "at_risk_report": AT_RISK_REPORT,
}

FACT_COLUMNS = [f.name for f in FACT_STUDENT_SCORES.fields]

SCORE_RECORDS = T.StructType(
    [T.StructField("landing_id", T.LongType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in CATEGORY_FIELDS + SCORE_FIELDS]
    + [T.StructField("overflow", T.StringType())]
)

LANDED_FILES = T.StructType([
    T.StructField("landing_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("header_line", T.StringType()),
])
