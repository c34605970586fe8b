"""String length and name normalisation helpers."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import length, pandas_udf, regexp_replace, rtrim, trim

ASCII_WHITE_SPACE = r"[ \t\n\x0B\f\r]+"


def unpadded_length(column: str) -> Column:
    """Return the length in code points, excluding trailing spaces, which do not count toward length limits."""
    return length(rtrim(column))


def normal_name(column: str) -> Column:
    """Normalise a name to lowercase NFC, collapsing and trimming whitespace.

    Spark has no built-in Unicode normalisation, so this uses a pandas UDF. Apply it to distinct names to limit the cost.
    """

    @pandas_udf("string")
    def to_lowercase_nfc(names: pd.Series) -> pd.Series:
        return names.map(
            lambda name: unicodedata.normalize("NFC", name).lower(), na_action="ignore"
        )

    return trim(regexp_replace(to_lowercase_nfc(column), ASCII_WHITE_SPACE, " "))
