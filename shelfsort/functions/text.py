"""Column expressions for names and text. All run inside the JVM (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the text cleaner understands it: tab to carriage return, U+001C to
# U+0020, U+0085 and the Unicode separator categories (Zs, Zl, Zp).
WHITE_SPACE_CLASS = r"\t-\r\x{1C}-\x{20}\x{85}\p{Z}"

# Characters that survive cleaning: letters, numbers, underscore, white space and the
# punctuation . , ; : ! ? ' " -
_KEEP_CLASS = r"\p{L}\p{N}_" + WHITE_SPACE_CLASS + r".,;:!?'\"\-"


def normalize_name(col: Column | str) -> Column:
    """Replace each character that isn't an ASCII letter or digit with '_', then lower-case.

    Runs are not collapsed, so the result has as many characters as the input:
    'Rare (Key)' becomes 'rare__key_'.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"[^a-zA-Z0-9]", "_"))


def join_text(col: Column | str, sep: str = " ") -> Column:
    """Join a list of strings, skipping null items; [] gives '' and null gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array_join(c, sep)


def clean_text(col: Column | str) -> Column:
    """Replace each disallowed character with one space, then strip both ends.

    Case and inner spacing are kept, so '【Hot】 50% off!' becomes 'Hot  50  off!'.
    """
    c = F.col(col) if isinstance(col, str) else col
    replaced = F.regexp_replace(c, f"[^{_KEEP_CLASS}]", " ")
    return F.regexp_replace(replaced, f"^[{WHITE_SPACE_CLASS}]+|[{WHITE_SPACE_CLASS}]+$", "")


def is_blank(col: Column | str) -> Column:
    """True when the text is empty or holds only Unicode white space characters."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_like(c, F.lit(r"^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
                                  r"\x{202F}\x{205F}\x{3000}]*$"))
