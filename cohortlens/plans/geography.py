"""Map departments to regions, upsert revised population estimates, and audit their coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.joins import sort_merge_join, lookup_join
from cohortlens.operators.ranking import get_latest_per_key
from cohortlens.operators.reshape import union_all
from cohortlens.schemas import (
    ESTIMATE_FIELDS,
    INTENDED_GRAINS,
    POPULATION_WIDE,
    REGION_FIELDS,
)
from cohortlens.session import checkpoint
from cohortlens.vocabulary import YEARS

_ESTIMATE_KEY = list(INTENDED_GRAINS["population_wide"])
_REVISED_COLUMNS = [column for column in ESTIMATE_FIELDS if column not in _ESTIMATE_KEY]


def with_regions(df: DataFrame, geography_df: DataFrame) -> DataFrame:
    """Add the region columns and a ``lookup_status`` by joining on department_code.

    The lookup is first deduplicated to one row per code, so the join preserves the row count. Codes with
    conflicting entries are marked ambiguous and codes with no entry are marked unknown; both get a null region.
    """
    region_struct = F.struct(*REGION_FIELDS)
    by_department = geography_df.filter("department_code IS NOT NULL").groupBy(
        "department_code"
    )
    lookup_df = by_department.agg(
        F.min(region_struct).alias("least"), F.max(region_struct).alias("greatest")
    ).selectExpr(
        "department_code",
        *(
            f"IF(least = greatest, least.{name}, NULL) AS {name}"
            for name in REGION_FIELDS
        ),
        "IF(least = greatest, 'matched', 'ambiguous') AS lookup_status",
    )
    joined_df = lookup_join(df, checkpoint(lookup_df), ["department_code"])
    return joined_df.selectExpr(
        *df.columns,
        *REGION_FIELDS,
        "coalesce(lookup_status, 'unknown') AS lookup_status",
    )


def merge_revisions(
    population_wide_df: DataFrame, revisions_df: DataFrame, geography_df: DataFrame
) -> DataFrame:
    """Upsert the latest revision of each year and department into the wide population table.

    Updated rows keep their region, and inserted rows get theirs from the geography lookup.
    ``merge_action`` records whether each row was updated, inserted or kept.
    """
    latest_df = get_latest_per_key(
        revisions_df.dropna(subset=_ESTIMATE_KEY),
        _ESTIMATE_KEY,
        ["published_at", "revision_id"],
    )
    upserts_df = checkpoint(latest_df.select(*ESTIMATE_FIELDS))

    updates_df = upserts_df.selectExpr(
        *_ESTIMATE_KEY,
        "true AS revised",
        *(f"{c} AS new_{c}" for c in _REVISED_COLUMNS),
    )
    existing_df = lookup_join(population_wide_df, updates_df, _ESTIMATE_KEY).selectExpr(
        *(
            f"IF(revised, new_{c}, {c}) AS {c}" if c in _REVISED_COLUMNS else c
            for c in POPULATION_WIDE
        ),
        "IF(revised, 'updated', 'kept') AS merge_action",
    )
    unmatched_df = sort_merge_join(
        upserts_df,
        population_wide_df.select(*_ESTIMATE_KEY).distinct(),
        _ESTIMATE_KEY,
        "left_anti",
    )
    inserted_df = with_regions(unmatched_df, geography_df).selectExpr(
        *POPULATION_WIDE, "'inserted' AS merge_action"
    )
    return existing_df.unionByName(inserted_df)


def find_coverage_issues(
    population_wide_df: DataFrame, geography_df: DataFrame
) -> DataFrame:
    """Return the first coverage issue, if any, for each study year and each department in either table.

    Findings are missing or repeated (in the population), unknown or ambiguous (in the lookup), and other_region
    (the two disagree on the region). The tables are unioned and compared in a single aggregation by department.
    """
    in_scope_df = population_wide_df.filter(F.col("year").isin(*YEARS))
    combined_df = union_all([in_scope_df, geography_df]).filter(
        "department_code IS NOT NULL"
    )
    # Wrap the region code in a struct so that min and max do not skip null codes.
    lookup_region_sql = "IF(year IS NULL, struct(region_code), NULL)"
    yearly_exprs = (
        f"""struct({year} AS year, count_if(year = {year}) AS nb_rows,
            sum(IF(year = {year}, ensemble_total, NULL)) AS inhabitants,
            min(IF(year = {year}, region_code, NULL)) AS region_code)"""
        for year in YEARS
    )
    departments_df = combined_df.groupBy("department_code").agg(
        F.expr(f"min({lookup_region_sql}) AS least"),
        F.expr(f"max({lookup_region_sql}) AS greatest"),
        F.expr(f"array({', '.join(yearly_exprs)}) AS years"),
    )
    finding_sql = """CASE WHEN nb_rows = 0 THEN 'missing' WHEN nb_rows > 1 THEN 'repeated' WHEN least IS NULL THEN 'unknown'
        WHEN least != greatest THEN 'ambiguous' WHEN NOT region_code <=> least.region_code THEN 'other_region' END"""
    findings_df = departments_df.selectExpr("*", "inline(years)").withColumn(
        "finding", F.expr(finding_sql)
    )
    return findings_df.filter("finding IS NOT NULL").select(
        "year", "department_code", "finding", "nb_rows", "inhabitants"
    )
