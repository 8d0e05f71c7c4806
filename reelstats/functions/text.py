"""Text expressions: Unicode trimming, title/year parsing and UTF-8 byte repair.

All of these are built from JVM-side Spark functions so they stay inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space at either end (spaces, tabs, no-break and em spaces, ...).
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"

# A title ending in " (<digits, spaces and '-'>)" carries its release year.
TITLE_YEAR_PATTERN = r"(?s)^(.*) \(([0-9 \-]*)\)$"


def trim_unicode(col: Column) -> Column:
    """Strip Unicode white space at both ends; ``F.trim`` only strips ASCII spaces."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def title_name(title: Column) -> Column:
    """The title without its trailing ``(year)`` bracket, after trimming."""
    t = trim_unicode(title)
    return F.when(t.rlike(TITLE_YEAR_PATTERN), F.regexp_extract(t, TITLE_YEAR_PATTERN, 1)).otherwise(t)


def title_year(title: Column) -> Column:
    """First '-'-separated number of the trailing bracket as an int, else null."""
    t = trim_unicode(title)
    bracket = F.regexp_extract(t, TITLE_YEAR_PATTERN, 2)
    first = F.trim(F.substring_index(bracket, "-", 1))
    year = F.when(t.rlike(TITLE_YEAR_PATTERN) & first.rlike("^[0-9]+$"), first)
    return year.try_cast("int")


# Well-formed UTF-8 byte sequences (Unicode Standard, table 3-7) written over the
# upper-case hex text of the bytes, two hex digits per byte.  Any byte that does
# not start one of these sequences is matched by the trailing ``..`` and dropped.
_CONT = "[89AB][0-9A-F]"  # continuation byte 80..BF
_WELL_FORMED = "|".join(
    [
        "[0-7][0-9A-F]",  # 00..7F
        f"(?:C[2-9A-F]|D[0-9A-F]){_CONT}",  # C2..DF 80..BF
        f"E0[AB][0-9A-F]{_CONT}",  # E0 A0..BF 80..BF
        f"E[1-9A-CEF]{_CONT}{_CONT}",  # E1..EC, EE..EF 80..BF 80..BF
        f"ED[89][0-9A-F]{_CONT}",  # ED 80..9F 80..BF (no surrogates)
        f"F0[9AB][0-9A-F]{_CONT}{_CONT}",  # F0 90..BF 80..BF 80..BF
        f"F[1-3]{_CONT}{_CONT}{_CONT}",  # F1..F3 80..BF x3
        f"F48[0-9A-F]{_CONT}{_CONT}",  # F4 80..8F 80..BF 80..BF
    ]
)
# One sequence per match (no repeated group), so long lines cannot exhaust the
# regex engine's stack.
UTF8_REPAIR_PATTERN = f"({_WELL_FORMED})|[0-9A-F]{{2}}"


def is_well_formed_utf8(raw: Column) -> Column:
    """True when every byte of ``raw`` belongs to a well-formed UTF-8 sequence
    (overlong forms, surrogates and code points above U+10FFFF are not)."""
    return F.is_valid_utf8(raw.cast("string"))


def repair_utf8(raw: Column) -> Column:
    """Delete every byte that is not part of a well-formed UTF-8 sequence.

    Valid input is returned as is (the regex only runs on broken rows); a real
    U+FFFD character and carriage returns are kept.
    """
    fixed = F.unhex(F.regexp_replace(F.hex(raw), UTF8_REPAIR_PATTERN, "$1"))
    return F.when(is_well_formed_utf8(raw), raw).otherwise(fixed)


def strip_one_trailing_cr(text: Column) -> Column:
    return F.regexp_replace(text, r"\r\z", "")


def split_fields(text: Column, sep: str, n: int) -> list[Column]:
    """Split into exactly ``n`` fields: surplus separators stay in the last
    field, missing fields become empty strings."""
    parts = F.split(text, sep, n)
    return [F.coalesce(F.get(parts, i), F.lit("")) for i in range(n)]
