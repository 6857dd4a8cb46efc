"""Words of letters and digits, the same in Python and in SQL expressions.

A-Z are lower-cased; all other characters stay as they are. A word is a run of
a-z, 0-9 and characters outside ASCII.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Bytes of UTF-8 text to those of its words; every byte between words becomes a space.
TO_WORDS = bytes(
    ord(chr(b).lower()) if chr(b) in UPPER else b if chr(b) in LOWER or 0x30 <= b <= 0x39 or b >= 0x80 else 0x20
    for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Words of a text in UTF-8; a null text has none."""
    return text.encode().translate(TO_WORDS).split() if text else []


def words(text: Column) -> Column:
    """Words of a text as an array; a null text gives an empty one."""
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lower, BETWEEN), "")
