"""Column expressions for review fields: cleaning, vote parsing, percentages and report text.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() and str.isspace() treat as white space: ASCII tab, line feed,
# vertical tab, form feed, carriage return, the four information separators 0x1C-0x1F, space,
# next line 0x85, no-break space 0xA0, ogham space 0x1680, the spaces 0x2000-0x200A, line and
# paragraph separators 0x2028-0x2029, narrow no-break space 0x202F, medium mathematical space
# 0x205F and ideographic space 0x3000. Written as a Java regex character class.
UNICODE_SPACE = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
# ASCII white space: space, tab, line feed, carriage return, vertical tab, form feed.
ASCII_SPACE = "[ \\t\\n\\r\\x0B\\f]"

# A plain decimal number: optional sign, ASCII digits with an optional fraction, optional exponent.
PLAIN_DECIMAL = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Infinity spelled out, any case, optional sign.
INFINITY_WORD = "^[+-]?(?i)(inf|infinity)$"
# A strict integer: optional sign and ASCII digits.
PLAIN_INTEGER = "^[+-]?[0-9]+$"

HELPFUL_THRESHOLD = 3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_as_null(c: Column | str) -> Column:
    """Empty text counts as missing."""
    return F.nullif(_col(c), F.lit(""))


def strip_unicode(c: Column | str) -> Column:
    """Remove Unicode white space from both ends."""
    return F.regexp_replace(_col(c), f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def strip_ascii(c: Column | str) -> Column:
    """Remove ASCII white space from both ends."""
    return F.regexp_replace(_col(c), f"^{ASCII_SPACE}+|{ASCII_SPACE}+$", "")


def clean_field(c: Column | str) -> Column:
    """Mapper cleaning: null to '', strip the ends, tab and LF to a space, CR removed."""
    return F.translate(strip_unicode(F.coalesce(_col(c), F.lit(""))), "\t\n\r", "  ")


def votes_infinite(c: Column | str) -> Column:
    """True when vote text reads as an infinite number (a word or beyond the double range)."""
    t = strip_unicode(_col(c))
    too_big = t.rlike(PLAIN_DECIMAL) & (F.abs(t.try_cast("double")) == F.lit(float("inf")))
    return F.coalesce(t.rlike(INFINITY_WORD) | too_big, F.lit(False))


def _scaled_whole(t: Column) -> Column:
    """Whole part (bigint) of a decimal with an exponent, by moving its point; null beyond the long range."""
    size = F.abs(t.try_cast("double"))
    before, after = F.regexp_extract(t, "^[+-]?0*([0-9]*)", 1), F.regexp_extract(t, "\\.([0-9]*)", 1)
    places = F.length(before) + F.regexp_extract(t, "[eE]([+-]?[0-9]+)$", 1).try_cast("int")
    moved = F.concat(F.regexp_extract(t, "^([+-]?)", 1), F.rpad(F.concat(before, after), places, "0"))
    return F.when((size < 1) | ((size < 1e19) & (places <= 0)), F.lit(0).cast("bigint")).when(size < 1e19, moved.try_cast("bigint"))


def lenient_votes(c: Column | str) -> Column:
    """Lenient vote count (bigint).

    A plain decimal is truncated toward zero, to the last digit; infinite values and values
    beyond the long range give null; nan, null, empty and any other text give 0.
    """
    t = strip_unicode(_col(c))
    whole = F.regexp_extract(t, "^([+-]?[0-9]*)", 1)
    return (
        F.when(F.coalesce(t.rlike(PLAIN_DECIMAL), F.lit(False)), F.when(t.rlike("[eE]"), _scaled_whole(t)).when(whole.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(whole.try_cast("bigint")))
        .when(F.coalesce(t.rlike(INFINITY_WORD), F.lit(False)), F.lit(None).cast("bigint"))
        .otherwise(F.lit(0).cast("bigint"))
    )


def finite_votes_helpful(c: Column | str, threshold: int = 3) -> Column:
    """Whether finite votes reach the threshold, also beyond the long range."""
    beyond = strip_unicode(_col(c)).try_cast("double") >= F.lit(float(1 << 62))
    votes = lenient_votes(c)
    return F.when(votes.isNotNull(), votes >= threshold).otherwise(F.coalesce(beyond, F.lit(False)) & ~votes_infinite(c))


def strict_votes(c: Column | str) -> Column:
    """Strict vote count (int): optional sign and ASCII digits within 32 bits, else null."""
    t = strip_ascii(_col(c))
    return F.when(t.rlike(PLAIN_INTEGER), t.try_cast("int"))


def is_helpful(votes: Column, threshold: int = HELPFUL_THRESHOLD) -> Column:
    """Helpful when votes reach the threshold; null votes are not helpful."""
    return F.coalesce(votes >= F.lit(threshold), F.lit(False))


def share_percent(helpful: Column | str, total: Column | str) -> Column:
    """helpful / total * 100 as a double, null when total is 0."""
    return F.try_divide(_col(helpful).cast("double"), _col(total).cast("double")) * F.lit(100.0)


def round_even(x: Column) -> Column:
    """Round to 2 decimals on the exact binary value, exact ties to even (Python's round)."""
    return F.regexp_replace(F.format_number(x, 2), ",", "").cast("double")


def pct_even(helpful: Column | str, total: Column | str) -> Column:
    """Helpful share in percent, 2 decimals, exact binary ties to even; 0 for no rows."""
    return F.coalesce(round_even(share_percent(helpful, total)), F.lit(0.0))


def pct_half_up(helpful: Column | str, total: Column | str) -> Column:
    """Helpful share in percent, 2 decimals, halves up on the shortest decimal form; 0 for no rows."""
    return F.coalesce(F.round(share_percent(helpful, total), 2), F.lit(0.0))


def shortest_decimal(x: Column) -> Column:
    """Shortest decimal text that reads back to the double, at least one fraction digit."""
    return x.cast("string")


def compact_decimal(x: Column) -> Column:
    """Shortest decimal text, with no fraction when the value is integral (50, 66.67)."""
    return F.when(x == F.floor(x), x.cast("bigint").cast("string")).otherwise(x.cast("string"))
