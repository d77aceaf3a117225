"""Render Python constants as Spark SQL literals.

Lookup tables and other generated expressions are passed to Spark as a single string, because
building them from ``Column`` objects requires a JVM call for every element.
"""

from collections.abc import Iterable, Mapping

Constant = str | int | float | bool | None


def literal(value: Constant) -> str:
    """Render a constant as a SQL literal, quoting and escaping strings."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(value)


def literal_list(values: Iterable[Constant]) -> str:
    """Render values as comma-separated SQL literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def literal_map(mapping: Mapping[Constant, Constant]) -> str:
    """Render a mapping as a SQL ``map(...)`` expression."""
    return f"map({literal_list(item for pair in mapping.items() for item in pair)})"


def literal_columns(**values: Constant) -> dict[str, str]:
    """Return a mapping of column names to SQL literals."""
    return {name: literal(value) for name, value in values.items()}


def identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
