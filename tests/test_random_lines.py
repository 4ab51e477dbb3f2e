"""Fuzz tests comparing the regex parser with a character-level reference parser on randomly corrupted synthetic lines."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal

import pytest

from tests.support import make_raw_lines_df
from tidebook.operators.parsing import malformed_lines, parse_lines, select_valid_rows
from tidebook.schemas import AMOUNT_TYPE, FUND_YIELD, LEDGER, PROFILE

_BITS = {"tinyint": 8, "int": 32, "bigint": 64}
_VALID_VALUES = {
    "tinyint": ["0", "-128", "127", "009"],
    "int": ["5", "2147483647", "-2147483648"],
    "bigint": ["1", "9223372036854775807", "-9223372036854775808", "0" * 30],
    "date": ["20140228", "20120229", "00010101", "15821010", "99991231"],
    AMOUNT_TYPE: ["0", "-1.5", "12.34", "9" * 18 + ".99"],
    "double": ["1", "-0.123456789012345678901234", "9" * 18],
    "string": ["Heron", "x" * 20, " ", "\N{CRAB}"],
}
_CORRUPTION_TOKENS = [
    '"',
    '""',
    ",",
    "\\",
    "N",
    r"\N",
    "-",
    ".",
    "0",
    "9",
    " ",
    "e",
    "\n",
    "\N{ARABIC-INDIC DIGIT ONE}",
    "",
]


def random_line(rng, table):
    fields = (
        rng.choice(_VALID_VALUES[sql_type] * 4 + ["", r"\N"])
        for sql_type in table.columns.values()
    )
    line = ",".join(f'"{field}"' if rng.random() < 0.3 else field for field in fields)
    for _ in range(rng.randrange(3)):
        position = rng.randrange(len(line) + 1)
        line = (
            line[:position]
            + rng.choice(_CORRUPTION_TOKENS)
            + line[position + rng.randrange(2) :]
        )
    return line


def split_fields(line):
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif character == '"' or state == "closed":
            raise ValueError("stray quote")
        else:
            fields[-1] += character
            state = "bare" if state == "start" else state
    if state == "quoted":
        raise ValueError("unclosed quote")
    return [None if field in ("", r"\N") else field for field in fields]


def parse_value(text, sql_type):
    integer_part, decimal_point, fraction = text.removeprefix("-").partition(".")
    is_number = all(
        part.isascii() and part.isdigit()
        for part in ([integer_part, fraction] if decimal_point else [integer_part])
    )
    if sql_type == "string" and len(text) <= 20:
        return text
    if is_number and sql_type == "date" and len(text) == len(integer_part) == 8:
        return date(int(text[:4]), int(text[4:6]), int(text[6:]))
    if (
        is_number
        and sql_type in _BITS
        and -(2 ** _BITS[sql_type]) <= 2 * int(text) < 2 ** _BITS[sql_type]
    ):
        return int(text)
    if is_number and len(integer_part) <= 18 and sql_type == "double":
        return float(text)
    if (
        is_number
        and len(integer_part) <= 18
        and sql_type == AMOUNT_TYPE
        and len(fraction) <= 2
    ):
        return Decimal(text)
    raise ValueError(text)


def try_parse_line(line, table):
    try:
        fields_with_types = zip(split_fields(line), table.columns.values(), strict=True)
        values = tuple(
            None if text is None else parse_value(text, sql_type)
            for text, sql_type in fields_with_types
        )
    except ValueError:
        return None
    return None if None in values[: len(table.key)] else values


@pytest.mark.parametrize(
    "table", [LEDGER, PROFILE, FUND_YIELD], ids=lambda table: table.name
)
def test_parse_lines_matches_reference_parser_on_random_input(spark, table):
    rng = random.Random(11)
    lines = [random_line(rng, table) for _ in range(10_000)]
    parsed_df = parse_lines(make_raw_lines_df(spark, {"a.csv": lines}), table)
    valid_rows = {
        row.line_no: row[2:] for row in select_valid_rows(parsed_df, table).collect()
    }
    assert (
        2000 < len(valid_rows) == len(lines) - malformed_lines(parsed_df).count() < 8000
    )
    for line_no, line in enumerate(lines, start=2):
        assert valid_rows.get(line_no) == try_parse_line(line, table), line
