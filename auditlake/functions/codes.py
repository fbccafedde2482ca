"""Business code tables of the audit warehouse."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Division labels by the numeric division code at the start of a hierarchy key.
# Codes 11-15 are the IT parts of divisions 1-5.
DIVISION_LABELS = {
    1: "GFPS",
    2: "GFCS",
    3: "GFMS",
    4: "CORP",
    5: "NonStandard",
    6: "GFUP",
    11: "GFPS[IT]",
    12: "GFCS[IT]",
    13: "GFMS[IT]",
    14: "CORP[IT]",
    15: "NonStandard[IT]",
}
NO_DIVISION = "no_division"

# Audit manual codes that the assurance report merges or renumbers (leading space kept).
MANUAL_CODE_REMAP = {
    " 243": " 043",
    " 251": " 051",
    " 252": " 252",
    " 452": " 252",
    " 272": " 072",
}

# Width of the hierarchy key prefixes: division, then business unit.
DIVISION_KEY_WIDTH = 4
BUSINESS_UNIT_KEY_WIDTH = 9


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def division_code(key: str | Column) -> Column:
    """Integer value of the trimmed first four characters, NULL unless all digits."""
    prefix = F.trim(F.substring(_col(key), 1, DIVISION_KEY_WIDTH))
    return F.when(prefix.rlike(r"^[0-9]+\z"), prefix.cast("int"))


def decode_division(key: str | Column) -> Column:
    """Division label of a hierarchy key; ``no_division`` for NULL, text or unknown codes."""
    return F.coalesce(
        F.element_at(_literal_map(DIVISION_LABELS), division_code(key)), F.lit(NO_DIVISION)
    )


def remap_manual_code(code: str | Column) -> Column:
    """Apply ``MANUAL_CODE_REMAP`` by exact match; other codes pass through."""
    col = _col(code)
    return F.coalesce(F.element_at(_literal_map(MANUAL_CODE_REMAP), col), col)


def business_unit_prefix(key: str | Column) -> Column:
    return F.substring(_col(key), 1, BUSINESS_UNIT_KEY_WIDTH)
