"""DuckDB reference SQL for the only modelling query that does not need a fitted model."""

from tidebook.queries.common_sql import expand_template
from tidebook.queries.features_sql import (
    CALENDAR,
    CITY_TRAINING,
    DATE_FEATURES,
    MARKET,
    STRUCTURE,
)

HORIZON_FIXED_FEATURES = f"""
WITH carried AS (
    SELECT city, DATE '2014-08-31' + unnest(range(1, 31))::INT AS report_date,
           {expand_template("coalesce(@::DOUBLE, 0) AS @", [*MARKET, *STRUCTURE])}
    FROM {CITY_TRAINING} t WHERE t.report_date = DATE '2014-08-31'
)
SELECT city, report_date, {expand_template("d.@", CALENDAR)}, is_holiday,
       if(day_of_month + days_to_holiday <= 30, days_to_holiday, 30) AS days_to_holiday,
       if(days_since_holiday < day_of_month, days_since_holiday, 30) AS days_since_holiday,
       {expand_template("@", [*MARKET, *STRUCTURE])}
FROM carried JOIN ({DATE_FEATURES}) d USING (report_date)
"""
