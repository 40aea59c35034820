"""Word tokens: lower-case runs of Cyrillic а-я, Latin a-z and digits (no stemming, no stop list)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token characters: Cyrillic а (U+0430) to я (U+044F), ASCII a-z and 0-9. ё and accented
# letters are outside the class and end a token.
TOKEN_PATTERN = "[а-яa-z0-9]+"


def tokens(text: Column | str) -> Column:
    """array<string> of the tokens of ``text``, in order."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(TOKEN_PATTERN), 0)
