"""Column expressions for the catalogue's raw text formats.

Every function here returns a ``Column`` built from Spark built-ins, so the
work stays inside the JVM and whole-stage code generation; nothing in this
module runs Python per row.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators and markers of the catalogue's text formats.
FIELD_SEP = "\x01"  # release and label files
TAB = "\t"  # stored rollup files
GENRE_LIST_SEP = ";"  # genres packed into one rollup field
TEXT_NULL = "\\N"  # how text tables write a null value

# Characters that a genre is trimmed of at both ends: everything up to U+0020.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

_ASCII_INT = r"\A[+-]?[0-9]+\z"
_UNICODE_INT = r"(?U)\A[+-]?\d+\z"


def _decimal_digit_table() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit (category Nd) and its ASCII value."""
    source, target = [], []
    for code in range(0x110000):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9"):
            source.append(ch)
            target.append(str(unicodedata.decimal(ch)))
    return "".join(source), "".join(target)


UNICODE_DIGITS, UNICODE_DIGIT_VALUES = _decimal_digit_table()


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cut_final_cr(line: Column | str) -> Column:
    """Drop one carriage return at the very end of a line (Windows line ends).

    A suffix test and a substring, not a regular expression; the regular
    expression cost about as much per line as reading the line.
    """
    c = col_of(line)
    return F.when(c.endswith("\r"), F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def cut_trailing(text: Column | str, ch: str) -> Column:
    """Drop every trailing ``ch``, the way Java's String.split drops trailing empty fields."""
    return F.rtrim(col_of(text), F.lit(ch))


def split_exact(text: Column | str, sep: str) -> Column:
    """Split on a single literal character, keeping empty fields."""
    return F.split(col_of(text), sep, -1)


def strict_int(text: Column | str, unicode_digits: bool = True, dtype: str = "int") -> Column:
    """Parse ``[+-]digits`` into a signed integer, null when malformed or out of range.

    No padding, fraction or exponent is accepted. With ``unicode_digits`` any
    Unicode decimal digit counts (full-width, Arabic-Indic, ...), as Java's
    ``Integer.parseInt`` allows; otherwise only ASCII digits do.
    """
    c = col_of(text)
    ascii_value = F.when(c.rlike(_ASCII_INT), c.try_cast(dtype))
    if not unicode_digits:
        return ascii_value
    # Only values holding non-ASCII digits pay for the translation.
    translated = F.translate(c, UNICODE_DIGITS, UNICODE_DIGIT_VALUES)
    return ascii_value.when(c.rlike(_UNICODE_INT), translated.try_cast(dtype))


def is_strict_int(text: Column | str, unicode_digits: bool = True) -> Column:
    return strict_int(text, unicode_digits).isNotNull()


def decade_truncated(year: Column | str) -> Column:
    """``year / 10 * 10`` with integer division toward zero: -5 gives 0, -15 gives -10."""
    y = col_of(year)
    return y - y % F.lit(10)


def decade_floored(year: Column | str) -> Column:
    """``floor(year / 10) * 10``: -5 gives -10.

    The result has 64 bits, as the floored decade of the eight smallest 32-bit
    years needs more than 32.
    """
    y = col_of(year).cast("long")
    return y - F.pmod(y, F.lit(10))


def trim_genre(genre: Column | str) -> Column:
    """Cut characters up to U+0020 (controls and space) from both ends; case is kept."""
    return F.trim(col_of(genre), F.lit(CONTROL_AND_SPACE))


def genre_tokens(genre: Column | str) -> Column:
    """Split a genre (or packed genre list) on ';', keeping empty tokens, no trimming."""
    return split_exact(genre, GENRE_LIST_SEP)


def pack_genres(genres: Column | str) -> Column:
    """Join a genre array with ';' (the stored rollup's genre list)."""
    return F.array_join(col_of(genres), GENRE_LIST_SEP)


def text_or_null_marker(value: Column | str) -> Column:
    """Render a value for a text table: nulls become ``\\N``."""
    return F.coalesce(col_of(value).cast("string"), F.lit(TEXT_NULL))


def null_if_marker(value: Column | str) -> Column:
    """Read a text-table value: exactly ``\\N`` is null."""
    c = col_of(value)
    return F.when(c != F.lit(TEXT_NULL), c)
