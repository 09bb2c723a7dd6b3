"""Text cleansing for names, addresses and titles.

Each policy deletes every character outside an allowed set. Nothing is
trimmed, case is kept, accented letters are deleted (not transliterated), a
value that loses every character becomes the empty string and null stays null.
Cleansing is idempotent: applying a policy twice equals applying it once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace that the cleansing policies keep: exactly these code points, in
# Java/RE2 regex class syntax. U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0,
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CLASS = (
    r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# Regex classes of the characters each policy deletes.
LETTERS_DROP = f"[^a-zA-Z{WHITESPACE_CLASS}]"
ALPHANUMERIC_DROP = f"[^a-zA-Z0-9{WHITESPACE_CLASS}]"
ADDRESS_DROP = f"[^a-zA-Z0-9.,{WHITESPACE_CLASS}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_letters(c: Column | str) -> Column:
    """Keep ASCII letters and whitespace only."""
    return F.regexp_replace(_col(c), LETTERS_DROP, "")


def clean_alphanumeric(c: Column | str) -> Column:
    """Keep ASCII letters, digits and whitespace."""
    return F.regexp_replace(_col(c), ALPHANUMERIC_DROP, "")


def clean_address(c: Column | str) -> Column:
    """Keep ASCII letters, digits, full stop, comma and whitespace."""
    return F.regexp_replace(_col(c), ADDRESS_DROP, "")


def normalise_email(c: Column | str) -> Column:
    """Trim surrounding whitespace and lower-case, so case variants compare equal."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))
