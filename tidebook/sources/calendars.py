"""Generated calendar and holiday tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tidebook.functions.dates import date_literal
from tidebook.schemas import DATE, HOLIDAYS
from tidebook.session import create_local_dataframe

# Public holidays in mainland China within the default timeline, as (name, start date, end date).
PUBLIC_HOLIDAYS = (
    ("Mid-Autumn Festival", date(2013, 9, 19), date(2013, 9, 21)),
    ("National Day", date(2013, 10, 1), date(2013, 10, 7)),
    ("New Year's Day", date(2014, 1, 1), date(2014, 1, 1)),
    ("Spring Festival", date(2014, 1, 31), date(2014, 2, 6)),
    ("Qingming Festival", date(2014, 4, 5), date(2014, 4, 7)),
    ("Labour Day", date(2014, 5, 1), date(2014, 5, 3)),
    ("Dragon Boat Festival", date(2014, 5, 31), date(2014, 6, 2)),
    ("Mid-Autumn Festival", date(2014, 9, 6), date(2014, 9, 8)),
)


def build_date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one row per date from `start` to `end`, inclusive."""
    if start > end:
        raise ValueError(f"the calendar would start on {start}, after its end on {end}")
    offsets = spark.range(0, (end - start).days + 1, numPartitions=1)
    return offsets.selectExpr(f"date_add({date_literal(start)}, int(id)) AS {DATE}")


def build_holiday_table(
    spark: SparkSession, periods: Iterable[tuple[str, date, date]] = PUBLIC_HOLIDAYS
) -> DataFrame:
    """Expand inclusive (name, start date, end date) periods into one row per holiday date."""
    rows = [
        {"holiday_date": start + timedelta(days=offset), "holiday_name": name}
        for name, start, end in periods
        for offset in range((end - start).days + 1)
    ]
    return create_local_dataframe(spark, rows, HOLIDAYS.ddl)
