"""Row selection that keeps parsing work single-pass.

``df.where(cond).select(cols)`` lets Catalyst push ``cond`` below the
projection that computes it. When the condition and the columns share an
expensive sub-expression (splitting a line, parsing a JSON payload) the
pushed filter re-evaluates it once per reference, outside common
sub-expression elimination. :func:`select_where` instead emits each row as a
zero- or one-element array and inlines it: the condition and the columns are
computed in one projection, each shared piece once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_where(df: DataFrame, cond: Column, cols: list[Column]) -> DataFrame:
    """Rows of ``df`` where ``cond`` is true, projected to ``cols``."""
    return df.select(F.inline(F.when(cond, F.array(F.struct(*cols)))))
