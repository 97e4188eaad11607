"""Missing-value rule for raw text.

Exported order files spell "no value" in several ways. These exact tokens, and
SQL NULL, count as missing; any other text (blank-only or differently cased
included) is kept byte for byte.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "missing" in the raw order files, matched exactly.
MISSING_TOKENS = ("", "NA", "N/A", "null", "NULL", "nan", "None")


def is_missing_text(col: Column | str) -> Column:
    """True when the text is NULL or one of the missing tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_if_missing(col: Column | str) -> Column:
    """The text itself, or NULL when it is a missing token."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*MISSING_TOKENS), c)


def nan_to_null(col: Column | str) -> Column:
    """A floating value, or NULL when it is NaN (NaN means "no value" in the
    raw files; Spark would otherwise group, sort and average it as a number)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def without_accents(text: str) -> str:
    """The canonical decomposition of a text without its combining marks: 'São' gives 'Sao'.

    Spark has no such function, so use it on distinct values in a Pandas UDF.
    """
    return text if text.isascii() else "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] != "M")
