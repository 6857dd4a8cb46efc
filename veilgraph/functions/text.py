"""Text helpers that Spark SQL lacks."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark import cloudpickle as _cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The code of this module runs inside Python workers; shipping it by value
# means executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def _strip_nfc(values: pd.Series) -> pd.Series:
    def one(v):
        if v is None:
            return None
        out = unicodedata.normalize("NFC", v.strip()).strip()
        return out or None

    return values.map(one)


def display_text(text: Column) -> Column:
    """Text with surrounding white space removed and Unicode NFC applied; empty
    results become null. Case is kept.

    Spark has no Unicode normalisation function, so this is a vectorised pandas
    UDF (Arrow batches, no per-row JVM round trip).
    """
    return _strip_nfc(text)


def normalised_label(label: Column) -> Column:
    """A relation label with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(label, r"(?U)^\s+|\s+$", ""))
