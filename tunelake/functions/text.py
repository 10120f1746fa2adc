"""Name keys: text compared up to case, surrounding spaces and Unicode form.

Spark has no Unicode-normalisation function, so the key is an Arrow-batched
pandas UDF. Callers should apply it to *distinct* names and join the keys
back, so the Python work grows with the vocabulary, not with the rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def normalise_name(text: str | None) -> str | None:
    """NFC, then strip surrounding white space, then lower-case."""
    if text is None:
        return None
    return unicodedata.normalize("NFC", text).strip().lower()


@pandas_udf(T.StringType())
def _name_key_udf(values: pd.Series) -> pd.Series:
    return values.map(normalise_name, na_action="ignore")


def name_key(c: Column | str) -> Column:
    """Normalised key of a name column (see :func:`normalise_name`)."""
    return _name_key_udf(F.col(c) if isinstance(c, str) else c)
