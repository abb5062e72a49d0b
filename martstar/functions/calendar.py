"""Calendar attributes of a date, as stored in the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(d: Column | str) -> list[Column]:
    """day_num, month_num, month_name (full English name), quarter_num and year_num."""
    d = F.col(d) if isinstance(d, str) else d
    return [
        F.dayofmonth(d).cast("int").alias("day_num"),
        F.month(d).cast("int").alias("month_num"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).cast("int").alias("quarter_num"),
        F.year(d).cast("int").alias("year_num"),
    ]
