"""Bronze layer: landed CSV lines parsed, deduplicated, validated and cleaned.

A landed line is identified by (landing_id, line_no); a line stored twice is
one line. Every per-landing figure is a grouped aggregate, so Spark combines
partial counts on the map side and a landing holding a third of all lines
never lands in one task. Landings are judged on a few flags for each line; only
lines that a job keeps are shuffled whole, to drop repeats, and they are dealt out in blocks, which
spreads a large landing evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.functions.expressions import (
    any_of,
    at_risk_flag,
    null_if_token,
    parse_score,
    score_non_numeric,
    trim_spaces,
)
from riskmart.schemas import BRONZE_WIDTH, CATEGORY_FIELDS, CATEGORY_MAX_LENGTH, SCORE_FIELDS
from riskmart.session import ROWS_AT_ONCE, broadcast_if_small, tasks_for, written

LINE_KEY = ["landing_id", "line_no"]
#: Lines of a landing that stay together when rows are dealt out to find repeats.
LINE_BLOCK = 65_536


def each_once(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct rows of ``lines``, which come from the rows ``stored``.

    Few lines repeat, so rows are dealt out before they are compared: in blocks of a landing, over as many tasks as
    keep each one's memory the same at any number of rows.
    """
    return (lines.withColumn("_block", F.shiftright(F.col("line_no").cast("long"), LINE_BLOCK.bit_length() - 1))
            .repartition(tasks_for(stored, ROWS_AT_ONCE), "landing_id", "_block").distinct().drop("_block"))


def distinct_lines(score_records: DataFrame) -> DataFrame:
    """One row per (landing_id, line_no).

    Rows equal in (landing_id, line_no) are identical copies, so a distinct
    over all columns is the same as keeping one row per key, and it runs as
    a hash aggregate instead of the sort-based aggregate that keeping the first string value of each key requires.
    """
    return each_once(score_records.select(*LINE_KEY, *CATEGORY_FIELDS, *SCORE_FIELDS, "overflow"), score_records)


def parse_fields(lines: DataFrame, *keep: str) -> DataFrame:
    """Null tokens become nulls, scores become doubles; text is otherwise unchanged.

    Keeps ``overflow`` (text beyond the eighth field) for the width checks, and the columns named by ``keep``.
    """
    cats = [null_if_token(c).alias(c) for c in CATEGORY_FIELDS]
    scores = [parse_score(c).alias(c) for c in SCORE_FIELDS]
    non_numeric = any_of([score_non_numeric(c) for c in SCORE_FIELDS]).alias("non_numeric")
    return lines.select(*LINE_KEY, *cats, *scores, non_numeric, "overflow", *keep)


def parsed_lines(score_records: DataFrame) -> DataFrame:
    """Distinct landed lines with parsed fields and ``overflow``."""
    return parse_fields(distinct_lines(score_records))


def parse_bronze_lines(score_records: DataFrame) -> DataFrame:
    """Every distinct landed line under the fixed eight-field schema."""
    return parsed_lines(score_records).drop("overflow")


def header_field_count(header_line: str = "header_line"):
    """Number of comma-separated names in a header after one leading byte-order mark."""
    return F.size(F.split(F.regexp_replace(F.col(header_line), "^\ufeff", ""), ",", -1)).cast("int")


def _kept(df: DataFrame | None = None):
    return F.col("math_score").isNotNull() & F.col("reading_score").isNotNull() & F.col("writing_score").isNotNull()


def line_flags(lines: DataFrame, *keep: str) -> DataFrame:
    """What the accept decision needs to know of each parsed line: a few flags instead of its texts."""
    kept = _kept()
    null_category = any_of([F.col(c).isNull() for c in CATEGORY_FIELDS])
    over_length = any_of([F.coalesce(F.length(trim_spaces(c)) > F.lit(n), F.lit(False))
                          for c, n in CATEGORY_MAX_LENGTH.items()])
    return lines.select(*LINE_KEY, kept.alias("_kept"), F.col("overflow").isNotNull().alias("_extra"), F.col("non_numeric").alias("_odd"),
                        (kept & null_category).alias("_null"), (kept & over_length).alias("_long"), *keep)


def line_counters() -> list:
    """Per-landing counters over the flags of distinct lines (one partial aggregate)."""
    return [
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_extra").alias("extra_field_lines"),
        F.count_if("_odd").alias("non_numeric_lines"),
        F.count_if("_null").alias("null_category_lines"),
        F.count_if("_long").alias("over_length_lines"),
        F.count_if("_kept").alias("kept_lines"),
        F.count_if(~F.col("_kept")).alias("null_score_lines"),
    ]


def landing_status(landed_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every landing judged by its distinct parsed lines."""
    return judged(landed_files, line_flags(lines).groupBy("landing_id").agg(*line_counters()))


def stored_status(landed_files: DataFrame, score_records: DataFrame) -> DataFrame:
    """Every landing judged by its stored rows, of which only flags are shuffled to count a repeated line once."""
    flags = each_once(line_flags(parse_fields(score_records)), score_records)
    return judged(landed_files, flags.groupBy("landing_id").agg(*line_counters()))


def judged(landed_files: DataFrame, counts: DataFrame) -> DataFrame:
    """Every landing with its header width, line counters and accept decision.

    A landing is accepted when its header names exactly eight fields, no line
    has extra fields, no score is non-numeric, no kept line has a null or
    over-long category, and at least one line is kept. A landing without lines
    has zero counts and is rejected. Carries ``file_name``, ``landed_at`` and
    ``exported_at`` for the jobs that need them.
    """
    joined = (landed_files
              .select("landing_id", "file_name", "exported_at", "landed_at", "header_line")
              .join(counts, "landing_id", "left")
              .fillna(0, subset=[c for c in counts.columns if c != "landing_id"])
              .withColumn("header_fields", header_field_count()))
    width_ok = F.col("header_fields") == F.lit(BRONZE_WIDTH)
    parseable = width_ok & (F.col("extra_field_lines") == 0) & (F.col("non_numeric_lines") == 0)
    accepted = (parseable & (F.col("null_category_lines") == 0) & (F.col("over_length_lines") == 0)
                & (F.col("kept_lines") > 0))
    reasons = F.array_compact(F.array(
        F.when(~width_ok, F.lit("header_fields")),
        F.when(F.col("extra_field_lines") > 0, F.lit("extra_fields")),
        F.when(F.col("non_numeric_lines") > 0, F.lit("non_numeric_scores")),
        F.when(F.col("null_category_lines") > 0, F.lit("null_categories")),
        F.when(F.col("over_length_lines") > 0, F.lit("over_length_categories")),
        F.when(F.col("kept_lines") == 0, F.lit("no_kept_lines")),
    ))
    return (joined
            .withColumn("parseable", parseable)
            .withColumn("accepted", accepted)
            .withColumn("reasons", reasons))


def _judged_once(landed_files: DataFrame, score_records: DataFrame) -> DataFrame:
    """The judged landings as a stored table, which lines are joined with without being shuffled for it."""
    return broadcast_if_small(written(stored_status(landed_files, score_records), "landings"))


def validate_landings(landed_files: DataFrame, score_records: DataFrame) -> DataFrame:
    """Accept or reject every landed file, with the counts behind the decision."""
    return decisions(stored_status(landed_files, score_records))


def decisions(status: DataFrame) -> DataFrame:
    """The columns of a landing's status that decide on it."""
    return status.select("landing_id", "file_name", "header_fields", "extra_field_lines",
                         "non_numeric_lines", "null_category_lines", "over_length_lines",
                         "kept_lines", "accepted")


CLEAN_COLUMNS = ["landing_id", "line_no", "source_file", "landed_at", *CATEGORY_FIELDS, *SCORE_FIELDS]


def clean_rows(lines: DataFrame, status: DataFrame) -> DataFrame:
    """Lines of accepted landings with all three scores present.

    Category text stays exactly as landed (untrimmed, case kept); scores stay
    doubles. The landing table side is small per line and is broadcast by
    adaptive execution when its measured size allows, else joined by a
    skew-aware sort-merge join.
    """
    accepted = (status.where("accepted")
                .select("landing_id", F.col("file_name").alias("source_file"), "landed_at"))
    return (lines.where(_kept())
            .join(accepted, "landing_id")
            .select(*CLEAN_COLUMNS))


def clean_bronze(landed_files: DataFrame, score_records: DataFrame) -> DataFrame:
    """The same from stored rows. Only lines that stay are shuffled whole, to drop repeats."""
    return each_once(clean_rows(parse_fields(score_records), _judged_once(landed_files, score_records)), score_records)


def column_count_guard(landed_files: DataFrame, score_records: DataFrame) -> DataFrame:
    """Landings whose header or lines are not exactly eight fields wide."""
    status = stored_status(landed_files, score_records)
    return (status
            .where((F.col("header_fields") != BRONZE_WIDTH) | (F.col("extra_field_lines") > 0))
            .select("landing_id", "file_name", "header_fields", "extra_field_lines"))


def risk_labels(lines: DataFrame) -> DataFrame:
    return lines.select(*LINE_KEY, at_risk_flag().alias("is_at_risk"))


def risk_label(score_records: DataFrame) -> DataFrame:
    """At-risk label of every distinct line: math or reading below 50, nulls false."""
    return risk_labels(parse_bronze_lines(score_records))


def training_rows(lines: DataFrame, status: DataFrame) -> DataFrame:
    """Lines of parseable landings: the five fields and the label; null scores kept."""
    parseable = status.where("parseable").select("landing_id")
    return (lines.join(parseable, "landing_id", "left_semi")
            .select(*LINE_KEY, *CATEGORY_FIELDS, at_risk_flag().alias("is_at_risk")))


def training_set(landed_files: DataFrame, score_records: DataFrame) -> DataFrame:
    """The same from stored rows, each line once."""
    return each_once(training_rows(parse_fields(score_records), _judged_once(landed_files, score_records)), score_records)


def scored_training_set(landed_files: DataFrame, score_records: DataFrame) -> DataFrame:
    """The training lines with their three scores, for other labels than the usual one."""
    parseable = _judged_once(landed_files, score_records).where("parseable").select("landing_id")
    return parsed_lines(score_records).join(parseable, "landing_id", "left_semi").select(*LINE_KEY, *CATEGORY_FIELDS, *SCORE_FIELDS)


def lines_before_scores(landed_files: DataFrame, score_records: DataFrame) -> DataFrame:
    """Distinct lines that still lack a score, of landings without faults; these may have no complete line yet."""
    faultless = (_judged_once(landed_files, score_records).where("parseable and null_category_lines = 0 and over_length_lines = 0")
                 .select("landing_id", F.col("file_name").alias("source_file")))
    lines = parse_fields(score_records).where(~_kept()).join(faultless, "landing_id").select(*LINE_KEY, "source_file", *CATEGORY_FIELDS)
    return each_once(lines, score_records)


def check_score_range(score_records: DataFrame) -> DataFrame:
    """Per score column: distinct lines and lines whose score is missing or outside 0-100."""
    lines = parse_bronze_lines(score_records)
    aggs = [F.count(F.lit(1)).alias("lines")]
    for c in SCORE_FIELDS:
        ok = F.coalesce(F.col(c).between(0, 100), F.lit(False))
        aggs.append(F.count_if(~ok).alias(c))
    wide = lines.agg(*aggs)
    stacked = wide.select(
        "lines",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("violations"))
                            for c in SCORE_FIELDS])).alias("v"))
    return stacked.select(
        F.col("v.column_name").alias("column_name"),
        F.col("lines"),
        F.col("v.violations").alias("violations"),
        ((F.col("lines") > 0) & (F.col("v.violations") == 0)).alias("passed"),
    )


def bronze_quality_report(landed_files: DataFrame, score_records: DataFrame) -> DataFrame:
    """Profile of every landing: stored rows, repeats, null and odd scores, untrimmed text."""
    columns = [*LINE_KEY, *CATEGORY_FIELDS, *SCORE_FIELDS, "overflow"]
    copies = score_records.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    fractional = sum(F.when(F.col(c).isNotNull() & (F.col(c) != F.floor(F.col(c))), 1).otherwise(0)
                     for c in SCORE_FIELDS)
    out_of_range = sum(F.when((F.col(c) < 0) | (F.col(c) > 100), 1).otherwise(0) for c in SCORE_FIELDS)
    untrimmed = sum(F.when(F.col(c).startswith(" ") | F.col(c).endswith(" "), 1).otherwise(0)
                    for c in CATEGORY_FIELDS)
    lines = parse_fields(copies, "copies").withColumns({"_fractional": fractional, "_out": out_of_range, "_untrimmed": untrimmed})
    profile = line_flags(lines, "copies", "_fractional", "_out", "_untrimmed").groupBy("landing_id").agg(
        *line_counters(),
        F.sum("copies").alias("stored_rows"),
        F.count_if(F.col("copies") > 1).alias("repeated_lines"),
        F.sum("_fractional").cast("long").alias("fractional_scores"),
        F.sum("_out").cast("long").alias("out_of_range_scores"),
        F.sum("_untrimmed").cast("long").alias("untrimmed_categories"),
    )
    return judged(landed_files, profile).select(
        "landing_id", "stored_rows", "lines", "repeated_lines", "null_score_lines", "fractional_scores",
        "out_of_range_scores", "untrimmed_categories", "accepted")


def score_profile(landed_files: DataFrame, score_records: DataFrame) -> DataFrame:
    """Per landing and score column: how many numbers it holds, their mean and range, to spot a score scale that drifted.

    A line stored twice counts once. Landings without numbers have zero and nulls. Scores are dealt out by line before they
    are averaged, so a large landing is spread over tasks.
    """
    scores = each_once(parse_fields(score_records).select(*LINE_KEY, *SCORE_FIELDS), score_records)
    wide = scores.groupBy("landing_id").agg(*[F.struct(F.count(c).alias("numeric_scores"), F.avg(c).alias("mean_score"), F.min(c).alias("min_score"),
                                                       F.max(c).alias("max_score")).alias(c) for c in SCORE_FIELDS])
    named = F.explode(F.array(*[F.struct(F.lit(c).alias("score_column"), F.col(c).alias("found")) for c in SCORE_FIELDS])).alias("s")
    return (landed_files.select("landing_id").join(wide, "landing_id", "left").select("landing_id", named)
            .select("landing_id", "s.score_column", F.coalesce("s.found.numeric_scores", F.lit(0).cast("long")).alias("numeric_scores"),
                    "s.found.mean_score", "s.found.min_score", "s.found.max_score"))


def dedupe_landed_lines(score_records: DataFrame) -> DataFrame:
    """The landing table with each (landing_id, line_no) stored once, columns unchanged."""
    return distinct_lines(score_records)
