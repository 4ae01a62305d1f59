"""Vectorized text helpers that Spark has no built-in for.

This module is shipped to Python workers by value (it imports nothing from
the package), so executors need no installed copy of the library.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters dropped from vendor names before comparing them.
NAME_PUNCTUATION = ".,&'-"


def name_key_text(name):
    """NFKC form, case-folded, without . , & ' -, white space collapsed and trimmed."""
    if name is None:
        return None
    key = unicodedata.normalize("NFKC", name).casefold()
    for ch in NAME_PUNCTUATION:
        key = key.replace(ch, "")
    return " ".join(key.split())


@F.pandas_udf(StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Arrow-batched :func:`name_key_text` over a column of names."""
    return names.map(name_key_text)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
