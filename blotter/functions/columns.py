"""Small helpers shared by the expression builders."""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Union[Column, str]


def as_column(c: ColumnLike) -> Column:
    """A column expression for a name or an existing expression."""
    return F.col(c) if isinstance(c, str) else c
