"""Normalise student and population labels so that they can be used as join keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.numbers import parse_nearest_int
from cohortlens.functions.text import map_lookup, replace_values, strip_white_space
from cohortlens.vocabulary import (
    CENTRE_VARIANT,
    DECLARED_GENDERS,
    GENDER_SPELLINGS,
    OVERSEAS,
    OVERSEAS_NAMES,
    STUDENT_TO_POPULATION_BAND,
    REGION_SPELLINGS,
    UNDECLARED,
    YEARS,
)


def student_age_band(raw: Column) -> Column:
    """Correct the one known spelling variant and map labels starting with 60 to the oldest age band."""
    band = F.trim(raw)
    return F.when(band.startswith("60"), "60 ans ou plus").otherwise(
        replace_values(band, {"30 à 34 ans": "30-34 ans"})
    )


def student_gender(raw: Column) -> Column:
    """Map known spellings to F or M, ignoring case. All other values, including null, become undeclared."""
    gender = F.when(raw.isin(*DECLARED_GENDERS), raw)
    for label in DECLARED_GENDERS:
        spelling_pattern = "|".join(
            spelling
            for spelling, canonical in GENDER_SPELLINGS.items()
            if canonical == label
        )
        gender = gender.when(raw.rlike(rf"(?i)\A *+(?:{spelling_pattern}) *+\z"), label)
    return gender.otherwise(UNDECLARED)


def student_region(raw: Column) -> Column:
    """Return the canonical region, grouping overseas names. Unknown names are kept and blanks become null."""
    region = F.trim(raw)
    return F.when(
        region != "",
        replace_values(
            region, REGION_SPELLINGS | dict.fromkeys(OVERSEAS_NAMES, OVERSEAS)
        ),
    )


def parse_start_year(raw: Column) -> Column:
    """Parse a year as an int. A lookup of years in and around the study period avoids parsing nearly all rows."""
    common_years = {str(year): year for year in (*YEARS, YEARS[-1] + 1, YEARS[0] - 1)}
    return F.coalesce(map_lookup(raw, common_years), parse_nearest_int(raw))


def normalize_population_region(region_name: Column, is_overseas: Column) -> Column:
    """Return the canonical region of a population row. The overseas flag overrides the name; blanks become null.

    The published marts normalise the Centre spelling only when it has no padding, so a padded
    value remains a separate region until ``report_region`` merges the two.
    """
    region = F.trim(region_name)
    return (
        F.when(is_overseas == 1, OVERSEAS)
        .when((region == CENTRE_VARIANT) & (region_name != region), region)
        .when(region != "", replace_values(region, REGION_SPELLINGS))
    )


def population_band(student_band: Column) -> Column:
    """Map a student age band to the wider population age band that contains it."""
    return map_lookup(student_band, STUDENT_TO_POPULATION_BAND)


def report_region(region: Column) -> Column:
    """Normalise a region for reports by trimming whitespace and standardising the Centre spelling."""
    return F.replace(
        strip_white_space(region),
        F.lit(CENTRE_VARIANT),
        F.lit(REGION_SPELLINGS[CENTRE_VARIANT]),
    )


def report_gender(gender: Column) -> Column:
    """Trim and normalise a manually edited gender. Only upper-case spellings are mapped; other values are kept."""
    return replace_values(strip_white_space(gender), GENDER_SPELLINGS)
