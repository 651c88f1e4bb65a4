"""Human-readable metric text for alert lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_metric(x: Column, digits: int) -> Column:
    """``x`` with a fixed number of decimals, or ``N/A`` when null."""
    return F.when(x.isNull(), F.lit("N/A")).otherwise(F.format_string(f"%.{digits}f", x))
