"""The file-reading rules in plain Python, one character at a time, for the jobs to be compared with."""

import csv
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from decimal import Decimal

NULL_TOKENS = {"", "NULL", "NA", "n/a", "nan"}
INTEGER_RANGES = {
    "is_drom": range(-9, 10),
    "int": range(-(2**31), 2**31),
    "bigint": range(-(2**63), 2**63),
}


def split_delivery_fields(line: str) -> list[str | None] | None:
    """The values of a delivered line, with None for an unquoted empty one; None if a quote is not closed."""
    fields, rest = [], line + ","
    while rest:
        rest = rest.lstrip(" \t")
        if not rest.startswith('"'):
            field, _, rest = rest.partition(",")
            fields.append(field.rstrip(" \t") or None)
            continue
        end = 1
        while end < len(rest) and (rest[end] != '"' or rest[end + 1] == '"'):
            end += 2 if rest[end] == '"' else 1
        fields.append(rest[1:end].replace('""', '"'))
        rest = rest[end + 1 :].lstrip(" \t")
        if not rest.startswith(","):
            return None
        rest = rest[1:]
    return fields


def parse_delivery_row(
    line: str, columns: Mapping[str, str], strict: bool
) -> tuple | None:
    fields = split_delivery_fields(line)
    if fields is None or len(fields) != len(columns):
        return None
    row = []
    for field, (name, kind) in zip(fields, columns.items()):
        if field is None or field == "NULL" or (field == "" and not strict):
            row.append(None)
        elif kind == "string":
            row.append(field)
        elif re.fullmatch("[+-]?[0-9]+", field) and int(field) in INTEGER_RANGES.get(
            name, INTEGER_RANGES[kind]
        ):
            row.append(int(field))
        else:
            return None
    return tuple(row)


def load(
    lines: Iterable[tuple], columns: Mapping[str, str], strict: bool
) -> tuple[list[tuple], list[tuple]]:
    """The loaded rows, and the file name and number of each bad line."""
    parsed = [
        (name, number, parse_delivery_row(text, columns, strict))
        for name, number, text in lines
        if number != 1
    ]
    bad = [(name, number) for name, number, row in parsed if row is None]
    aborted = {name for name, _ in bad} if strict else set()
    return [
        row for name, _, row in parsed if row is not None and name not in aborted
    ], bad


def decode(content: bytes) -> tuple[str, str]:
    try:
        return "utf-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return "latin-1", content.decode("latin-1")


def read_file(
    content: bytes, separator: str = ","
) -> tuple[list[str], list[list[str | None]]]:
    """A hand-edited file's header names, and its lines with one value or None for each name."""
    lines = [
        line for line in decode(content)[1].replace("\r\n", "\n").split("\n") if line
    ]
    # The csv module would end a record at a lone carriage return, so that is hidden from it.
    parsed = (
        next(csv.reader([line.replace("\r", "\1")], delimiter=separator))
        for line in lines
    )
    records = [[field.replace("\1", "\r") for field in record] for record in parsed]
    header = [name.strip().upper() for name in records[0]] if records else []
    padded = [(record + [""] * len(header))[: len(header)] for record in records[1:]]
    return header, [
        [None if field in NULL_TOKENS else field for field in record]
        for record in padded
    ]


def read_columns(
    content: bytes, *names: str, separator: str = ","
) -> list[list[str | None]]:
    header, records = read_file(content, separator)
    return [
        [record[header.index(name)] if name in header else None for name in names]
        for record in records
    ]


def is_number(text: str) -> bool:
    return bool(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text))


def number(text: str | None) -> float | None:
    return float(text) if text is not None and is_number(text.strip()) else None


def year(text: str | None) -> int | None:
    if number(text) is None:
        return None
    value = Decimal(text.strip())
    return (
        int(value)
        if value == int(value) and int(value) in INTEGER_RANGES["int"]
        else None
    )


def sum_by_key(pairs: Iterable[tuple]) -> dict:
    totals = defaultdict(float)
    for key, amount in pairs:
        totals[key] += amount or 0.0
    return dict(totals)
