"""Category labels saved in either snake_case or display form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import _col


def normalize_label(c: Column | str) -> Column:
    """``farm_labour``, ``farm labour`` and ``Farm Labour`` all become ``Farm Labour``.

    Underscores become spaces, then every space-separated word gets an
    upper-case first letter and a lower-case rest.
    """
    return F.initcap(F.regexp_replace(_col(c), "_", " "))
