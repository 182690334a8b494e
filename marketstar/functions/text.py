"""Text folding used to merge spelling variants of place names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from marketstar.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)


def fold_text(value: str | None) -> str | None:
    """Accent-free, lower-case text without surrounding white space.

    Accents are removed by canonical decomposition (NFD) and dropping the
    combining marks.  NULL, and text that folds to nothing, give NULL.
    """
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value)
    stripped = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
    folded = stripped.lower().strip()
    return folded or None


@pandas_udf(T.StringType())
def _fold_series(values: pd.Series) -> pd.Series:
    # Place names repeat heavily (one city can hold a large share of rows),
    # so fold each distinct value of the Arrow batch once.
    uniques = values.dropna().unique()
    mapping = {v: fold_text(v) for v in uniques}
    return values.map(mapping, na_action="ignore")


def fold_place(col: str | Column) -> Column:
    """Column form of :func:`fold_text`, vectorised over Arrow batches."""
    c = F.col(col) if isinstance(col, str) else col
    return _fold_series(c)
