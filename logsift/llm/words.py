"""Words of a text: maximal runs of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SEPARATOR = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATOR), "")


def word_count(text: Column) -> Column:
    """How many words ``text`` has; 0 for NULL."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("bigint")


def row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart: the id (NULL as the largest number) and a hash of the text."""
    return F.struct(
        F.coalesce(F.col(id_col).cast("bigint"), F.lit(2**63 - 1)).alias("id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("mark")
    )
