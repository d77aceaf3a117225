"""Numeric parsing, safe division and exact rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accept only plain notation with optional surrounding spaces. Spark's casts alone would also
# accept exponents, "NaN", "Infinity" and type suffixes such as "12d".
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++) *+\z"
WHOLE_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?0*+|\.0++) *+\z"


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double. Return null for invalid input."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_nearest_int(text: Column) -> Column:
    """Parse a decimal string as an int, rounding half up. Return null for invalid input or overflow."""
    return F.when(text.rlike(DECIMAL_PATTERN), _to_int(text))


def parse_whole_int(text: Column) -> Column:
    """Parse a whole number such as ``12`` or ``12.0`` as an int. Return null for other input or overflow."""
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), _to_int(text))


def _to_int(text: Column) -> Column:
    return text.try_cast("decimal(10,0)").try_cast("int")


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is 0."""
    return F.try_divide(numerator, denominator)


def share(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise null."""
    return F.expr(f"CASE WHEN {denominator} > 0 THEN {numerator} / {denominator} END")


def gap_points(first_share: str, second_share: str) -> Column:
    """Return the difference between two shares in percentage points."""
    return F.expr(f"100 * ({first_share} - {second_share})")


def exact_product(left: str, right: str | int) -> str:
    """Return SQL that multiplies two integers as a decimal wide enough for the product of any two bigints."""
    return f"(CAST({left} AS DECIMAL(38, 0)) * {right})"


def rounded_ratio(
    numerator: str, denominator: str, places: int, factor: int = 1
) -> Column:
    """Return ``factor * numerator / denominator`` for integer expressions, rounded half away from zero.

    Rounding uses integer arithmetic because a double cannot represent a tie such as 1.005 exactly
    and could round it in either direction. Return null for a null operand or a zero denominator.
    """
    doubled_numerator = exact_product(f"abs({numerator})", 2 * factor * 10**places)
    doubled_denominator = exact_product(f"abs({denominator})", 2)
    scaled_quotient = (
        f"({doubled_numerator} + abs({denominator})) DIV {doubled_denominator}"
    )
    sign = f"IF((({numerator}) < 0) = (({denominator}) < 0), 1, -1)"
    return F.expr(
        f"CASE WHEN ({denominator}) != 0 THEN {sign} * ({scaled_quotient}) / {10**places} END"
    )


def rounded_gap_points(
    first_share: tuple[str, str], second_share: tuple[str, str], places: int
) -> Column:
    """Return the percentage-point difference between two (part, total) shares, rounding only after subtraction."""
    (first_part, first_total), (second_part, second_total) = first_share, second_share
    difference = f"{exact_product(first_part, second_total)} - {exact_product(second_part, first_total)}"
    return rounded_ratio(
        difference, exact_product(first_total, second_total), places, factor=100
    )
