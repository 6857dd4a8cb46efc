"""What counts as a word in every text operator of this package.

A word is a run of characters other than the six ASCII white-space characters.
``bytes.split()`` splits UTF-8 text at exactly these, so Python code that works
on encoded text agrees with the patterns that SQL expressions use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


def encoded(text: str | None) -> bytes:
    """UTF-8 bytes of a text; a null text is empty."""
    return text.encode() if text else b""


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
