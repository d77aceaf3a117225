"""Validate and parse CSV lines. Fields may be double-quoted, with embedded quotes escaped by doubling.

All regex quantifiers here are possessive, so a line of any length is matched in linear time.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.literals import literal

_PADDING_PATTERN = r"[ \t]*+"
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'

TEXT_FIELD_PATTERN = (
    f'{_PADDING_PATTERN}(?:"{_QUOTED_CONTENT_PATTERN}"{_PADDING_PATTERN}|(?!")[^,]*+)'
)
ANY_RECORD_PATTERN = rf"\A{TEXT_FIELD_PATTERN}(?:,{TEXT_FIELD_PATTERN})*+\z"

# from_csv treats U+FFFF as the end of a line, so it is escaped before parsing.
_ESCAPES = {chr(0xFFFE): chr(0xFFFE) + "0", chr(0xFFFF): chr(0xFFFE) + "1"}


def build_field_pattern(value_pattern: str) -> str:
    """Build a regex for an optionally padded or quoted field that is empty or matches ``value_pattern``."""
    return f'{_PADDING_PATTERN}(?:{value_pattern}|"(?:{value_pattern})"|){_PADDING_PATTERN}'


def build_record_pattern(field_patterns: Iterable[str]) -> str:
    """Build a regex for a full line containing exactly the given fields."""
    return (
        r"\A"
        + ",".join(rf"(?>{pattern}(?=,|\z))" for pattern in field_patterns)
        + r"\z"
    )


def parse_record(
    line: Column, column_types: Mapping[str, str], null_value: str, empty_value: str
) -> Column:
    """Parse a well-formed CSV line into a struct of ``column_types``, setting ``_failed`` on a type mismatch.

    ``""`` is read as ``empty_value``. Use ``text_field_sql`` to unescape text fields. The whitespace
    trimming in ``from_csv`` would also remove control characters and a leading byte-order mark, so
    padding is stripped beforehand and a dummy field is prepended.
    """
    text = F.concat(F.lit(","), line)
    for character, escaped in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escaped))
    has_padding = (
        line.contains(" ,")
        | line.contains(", ")
        | line.contains("\t")
        | (F.trim(line) != line)
    )
    unpadded = F.regexp_replace(
        text,
        rf',{_PADDING_PATTERN}("{_QUOTED_CONTENT_PATTERN}"|(?:{_PADDING_PATTERN}[^, \t]++)*+){_PADDING_PATTERN}',
        ",$1",
    )
    schema = ", ".join(
        [
            "_spare string",
            *(f"{name} {data_type}" for name, data_type in column_types.items()),
            "_failed string",
        ]
    )
    options = dict(
        escape='"',
        nullValue=null_value,
        emptyValue=empty_value,
        columnNameOfCorruptRecord="_failed",
    )
    return F.from_csv(F.when(has_padding, unpadded).otherwise(text), schema, options)


def text_field_sql(field: str) -> str:
    """Return a SQL expression that unescapes a text field produced by ``parse_record``."""
    for character, escaped in reversed(_ESCAPES.items()):
        field = f"replace({field}, {literal(escaped)}, {literal(character)})"
    return field


def split_values(line: Column, separator: str = ",") -> Column:
    """Split a line into an array with any number of values, preserving their padding.

    An unclosed quote extends to the end of the line, and text after a closing quote is kept.
    """
    if len(separator) != 1 or separator in '"\n':
        raise ValueError(
            "A separator is one character, other than a double quote or a line feed."
        )
    separator_pattern = rf"\x{{{ord(separator):x}}}"
    field_pattern = f'{separator_pattern}((?:"{_QUOTED_CONTENT_PATTERN}"?)?[^{separator_pattern}]*+)'
    fields = F.regexp_extract_all(
        F.concat(F.lit(separator), line), F.lit(field_pattern)
    )
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, re.escape(separator))
    )


def _unquote(field: Column) -> Column:
    quoted_text, suffix = (
        F.regexp_extract(field, rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)', group)
        for group in (1, 2)
    )
    return F.when(
        field.startswith('"'),
        F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(field)
