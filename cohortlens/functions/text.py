"""Text cleaning and lookups."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.literals import Constant, literal_map

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Code points with the Unicode White_Space property.
_LATIN_1_SPACES = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0)
_OTHER_SPACES = (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
WHITESPACE = "".join(map(chr, _LATIN_1_SPACES + _OTHER_SPACES))


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. ``F.trim`` removes only ASCII spaces."""
    # Trimming with a character set is slow, so skip it when both ends are visible ASCII.
    text_bytes = text.cast("binary")
    first_is_visible, last_is_visible = (
        F.substring(text_bytes, position, 1).between(b"!", b"~") for position in (1, -1)
    )
    return F.when(first_is_visible & last_is_visible, text).otherwise(
        F.btrim(text, F.lit(WHITESPACE))
    )


def map_lookup(key: Column, mapping: Mapping[Constant, Constant]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    return F.try_element_at(F.expr(literal_map(mapping)), key)


def replace_values(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``replacements``, leaving all others unchanged."""
    return F.coalesce(map_lookup(text, replacements), text)


def contains_ignoring_case(text: Column, substring: str) -> Column:
    """Check whether the text contains ``substring``. Matching is case-insensitive but accent-sensitive."""
    return F.lower(text).contains(substring.lower())


def is_utf8(content: Column) -> Column:
    """Check whether a binary value is valid UTF-8."""
    return F.is_valid_utf8(content.cast("string"))


def decode_text(content: Column) -> Column:
    """Decode bytes as UTF-8, dropping a leading byte-order mark. Fall back to Latin-1 if any byte is invalid."""
    text = content.cast("string")
    return (
        F.when(~is_utf8(content), F.decode(content, "ISO-8859-1"))
        .when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2)))
        .otherwise(text)
    )
