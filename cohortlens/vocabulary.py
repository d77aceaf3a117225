"""Constants for the scope of the study and the labels used by its two data sources."""

from typing import NamedTuple

YEARS = (2022, 2023, 2024, 2025)
CATEGORY = "Data"

WOMEN = "F"
MEN = "M"
UNDECLARED = "Non renseigné"
ALL_GENDERS = "ALL"
DECLARED_GENDERS = (WOMEN, MEN)
STUDENT_GENDERS = (WOMEN, MEN, UNDECLARED)
POPULATION_GENDERS = (WOMEN, MEN, ALL_GENDERS)

# Maps upper-case spellings of a declared gender to the canonical code.
GENDER_SPELLINGS = {"F": WOMEN, "FEMME": WOMEN, "M": MEN, "H": MEN, "HOMME": MEN}

# Maps each five-year student age band to the population band that contains it.
STUDENT_TO_POPULATION_BAND = {
    "20-24 ans": "20-39 ans",
    "25-29 ans": "20-39 ans",
    "30-34 ans": "20-39 ans",
    "35-39 ans": "20-39 ans",
    "40-44 ans": "40-59 ans",
    "45-49 ans": "40-59 ans",
    "50-54 ans": "40-59 ans",
    "55-59 ans": "40-59 ans",
    "60 ans ou plus": "60+ ans",
}
STUDENT_BANDS = tuple(STUDENT_TO_POPULATION_BAND)
ADULT_BANDS = tuple(dict.fromkeys(STUDENT_TO_POPULATION_BAND.values()))

# Count columns in the wide population table are named <gender prefix>_<age suffix>.
GENDER_PREFIXES = {ALL_GENDERS: "ensemble", MEN: "hommes", WOMEN: "femmes"}
BAND_SUFFIXES = {
    "0-19 ans": ("0_19",),
    "20-39 ans": ("20_39",),
    "40-59 ans": ("40_59",),
    "60+ ans": ("60_74", "75_plus"),
}
POPULATION_BANDS = tuple(BAND_SUFFIXES)
AGE_SUFFIXES = tuple(
    suffix for suffixes in BAND_SUFFIXES.values() for suffix in suffixes
)

# Overseas regions are grouped into one. Student rows identify them by name, population rows by a flag.
OVERSEAS = "DROM"
OVERSEAS_NAMES = ("Guadeloupe", "Martinique", "Réunion", "La Réunion", "Guyane", "DOM")
OVERSEAS_DEPARTMENTS = ("971", "972", "973", "974", "976")

# Maps known variant spellings of mainland regions to their canonical labels.
CENTRE_VARIANT = "Centre-Val de Loire"
REGION_SPELLINGS = {
    "Auvergne-Rhone-Alpes": "Auvergne-Rhône-Alpes",
    "Bourgogne-Franche-Comte": "Bourgogne-Franche-Comté",
    CENTRE_VARIANT: "Centre-Val-de-Loire",
    "Grand-Est": "Grand Est",
    "Ile-de-France": "Île-de-France",
    "Pays-de-la-Loire": "Pays de la Loire",
    "Provence-Alpes-Cote-d-Azur": "Provence-Alpes-Côte d'Azur",
}


class JoinStatusLabels(NamedTuple):
    """Labels indicating which sides of a join a row was found on."""

    both: str
    students_only: str
    population_only: str


# Join status labels used by the marts and by the analysts' reports, respectively.
MATCH_STATUSES = JoinStatusLabels("matched", "etudiants_only", "insee_only")
MERGE_STATUSES = JoinStatusLabels("both", "left_only", "right_only")
