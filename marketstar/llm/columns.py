"""Column names and text sizes for functions that take any table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def free_name(docs: DataFrame, name: str) -> str:
    """The name, with underscores in front until docs has no column of that name."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def hash_ranges(docs: DataFrame, size: int) -> int:
    """How many hash ranges the words of all texts need, so that one has about size bytes of text, whatever the corpus."""
    return 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // size
