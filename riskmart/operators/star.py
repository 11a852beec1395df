"""Star-schema loading: members, dimension upserts, key resolution, fact rows.

Dimension matching ignores surrounding U+0020 spaces and letter case: a
field's match key is ``lower(trim(text))``. A new member is stored in its
smallest trimmed spelling. Dimensions hold one row per distinct member, so
they stay small next to the staged rows; joins against them are left to
adaptive execution, which broadcasts them when their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.functions.expressions import match_key, ntz_literal, trim_spaces, truncate_to_int
from riskmart.operators.numbering import next_id, number_rows
from riskmart.schemas import DEMOGRAPHIC_FIELDS, FACT_COLUMNS, INTERVENTION_FIELDS
from riskmart.session import ROWS_AT_ONCE, tasks_for


def _keys(fields) -> list[str]:
    return [f"_key_{c}" for c in fields]


def with_match_keys(df: DataFrame, fields) -> DataFrame:
    return df.withColumns({f"_key_{c}": match_key(c) for c in fields})


def members(staged: DataFrame, fields) -> DataFrame:
    """Distinct members among staged rows, each in its smallest trimmed spelling.

    Output: the spelling columns, their match keys and ``staged_rows``.
    Rows are first counted per distinct raw text (a hash aggregate combined
    on the map side, so a member holding a third of all rows never meets
    one task whole); spellings are then chosen over those few distinct
    texts.
    """
    texts = staged.groupBy(*fields).agg(F.count(F.lit(1)).alias("_rows"))
    keyed = with_match_keys(texts, fields)
    spelling = F.struct(*[trim_spaces(c).alias(c) for c in fields])
    grouped = keyed.groupBy(*_keys(fields)).agg(
        F.min(spelling).alias("_spelling"), F.sum("_rows").alias("staged_rows"))
    return grouped.select(*[F.col(f"_spelling.{c}").alias(c) for c in fields], *_keys(fields),
                          F.col("staged_rows").cast("long").alias("staged_rows"))


def distinct_members(staged: DataFrame) -> DataFrame:
    return members(staged, DEMOGRAPHIC_FIELDS).select(*DEMOGRAPHIC_FIELDS, "staged_rows")


def new_members(staged: DataFrame, dim: DataFrame, fields) -> DataFrame:
    """Staged members whose match keys no dimension row holds (near-duplicates count as held)."""
    held = with_match_keys(dim, fields).select(*_keys(fields)).distinct()
    return members(staged, fields).join(held, _keys(fields), "left_anti")


def new_demographics(staged: DataFrame, dim: DataFrame) -> DataFrame:
    return new_members(staged, dim, DEMOGRAPHIC_FIELDS).select(*DEMOGRAPHIC_FIELDS)


def new_interventions(staged: DataFrame, dim: DataFrame) -> DataFrame:
    return new_members(staged, dim, INTERVENTION_FIELDS).select(*INTERVENTION_FIELDS)


def drifted_spellings(staged: DataFrame, dim: DataFrame, dimension: str, id_col: str, fields) -> DataFrame:
    """Per landing, spellings that equal no member as written but match one once spaces and case are left out.

    Rows are counted for each landing and spelling before they meet the dimension.
    """
    fields = list(fields)
    texts = staged.groupBy("landing_id", *fields).agg(F.count(F.lit(1)).alias("staged_rows"))
    return (with_match_keys(texts.join(dim.select(*fields).distinct(), fields, "left_anti"), fields)
            .join(member_ids(dim, id_col, fields), _keys(fields))
            .select(F.lit(dimension).alias("dimension"), "landing_id", F.array(*fields).alias("spelling"), F.col(id_col).alias("member_id"), "staged_rows"))


def upsert_dimension(dim: DataFrame, staged: DataFrame, id_col: str, fields) -> DataFrame:
    """The dimension plus one row per new member, numbered after the largest id.

    New ids follow the members' spellings in code-point order. Existing rows
    are returned unchanged; a second run on the same staged rows adds none.
    """
    fresh = new_members(staged, dim, fields).select(*fields)
    first = next_id(dim, id_col)
    numbered = number_rows(fresh, list(fields), id_col, start=first)
    return dim.select(id_col, *fields).unionByName(numbered.select(id_col, *fields))


def member_ids(dim: DataFrame, id_col: str, fields) -> DataFrame:
    """Match keys -> smallest id holding them (near-duplicates resolve to the oldest member)."""
    return with_match_keys(dim, fields).groupBy(*_keys(fields)).agg(F.min(id_col).alias(id_col))


def resolve_keys(staged: DataFrame, dim_demographics: DataFrame, dim_interventions: DataFrame) -> DataFrame:
    """Attach demographic_id and intervention_id to every staged row by match keys."""
    demo = member_ids(dim_demographics, "demographic_id", DEMOGRAPHIC_FIELDS)
    intv = member_ids(dim_interventions, "intervention_id", INTERVENTION_FIELDS)
    keyed = with_match_keys(with_match_keys(staged, DEMOGRAPHIC_FIELDS), INTERVENTION_FIELDS)
    return (keyed.join(demo, _keys(DEMOGRAPHIC_FIELDS), "left")
            .join(intv, _keys(INTERVENTION_FIELDS), "left")
            .drop(*_keys(DEMOGRAPHIC_FIELDS), *_keys(INTERVENTION_FIELDS)))


STAGED_ORDER = ["landed_at", "landing_id", "line_no"]


def surrogate_row_ids(staged: DataFrame, start: int = 1, tasks: int | None = None) -> DataFrame:
    """student_id = start, start + 1, ... over staged rows in (landed_at, landing_id, line_no) order.

    Without a number of ``tasks`` to sort them in, the rows are counted, so they should be stored.
    """
    return number_rows(staged, STAGED_ORDER, "student_id", start=start, partitions=tasks or tasks_for(staged, ROWS_AT_ONCE))


def build_fact(staged: DataFrame, dim_demographics: DataFrame, dim_interventions: DataFrame, batch_id: str, load_time,
               model_version: str, first_student: int = 1) -> DataFrame:
    """The fact of scored staged rows, whose members the dimensions hold.

    Keys are resolved before rows are numbered, so the sort and the stored copy behind the numbers carry ids instead of texts.
    """
    resolved = resolve_keys(staged, dim_demographics, dim_interventions).drop(*DEMOGRAPHIC_FIELDS, *INTERVENTION_FIELDS)
    return fact_rows(surrogate_row_ids(resolved, first_student, tasks_for(staged, ROWS_AT_ONCE)), batch_id, load_time, model_version)


def fact_rows(resolved: DataFrame, batch_id: str, load_time, model_version: str) -> DataFrame:
    """Fact rows from numbered, resolved, scored staged rows, with lineage stamped.

    Scores are truncated toward zero into int; lineage is one run context on
    every row; source_file is the row's landing file.
    """
    return resolved.select(
        "student_id", "demographic_id", "intervention_id",
        truncate_to_int("math_score").alias("math_score"),
        truncate_to_int("reading_score").alias("reading_score"),
        truncate_to_int("writing_score").alias("writing_score"),
        F.col("predicted_risk").cast("int").alias("predicted_risk"),
        F.lit(batch_id).alias("batch_id"),
        ntz_literal(load_time).alias("load_date"),
        F.col("source_file"),
        F.lit(model_version).alias("model_version"),
    ).select(*FACT_COLUMNS)
