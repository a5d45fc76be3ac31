"""DuckDB SQL equivalents of the electricity meter jobs."""

from fitwright.plans.power import MEASURES


def _expand_measures(template: str) -> str:
    return ", ".join(template.replace("@", name) for name in MEASURES)


TYPED_READINGS_CTE = rf"""typed AS (
    SELECT DISTINCT reading_id, meter_id,
           CASE WHEN regexp_full_match(reading_date, '\d\d?/\d\d?/\d\d\d\d') AND reading_date NOT LIKE '%/0000'
                THEN try_strptime(reading_date, '%d/%m/%Y')::DATE END AS reading_day,
           CASE WHEN regexp_full_match(reading_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN try_cast(reading_time AS TIME) END AS clock,
           {_expand_measures("CASE WHEN regexp_full_match(@, '-?[0-9]+([.][0-9]+)?') THEN try_cast(@ AS DOUBLE) END AS @")}
    FROM power_readings
)"""

DEDUPLICATED_READINGS_CTE = f"""{TYPED_READINGS_CTE}, counted AS (
    SELECT * FROM typed WHERE reading_day IS NOT NULL AND clock IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY meter_id, reading_day, clock ORDER BY reading_id DESC) = 1
)"""

_REPAIRED_CTE = f"""{DEDUPLICATED_READINGS_CTE}, carried AS (
    SELECT meter_id, reading_day, clock, list_count([{_expand_measures("@")}]) AS own,
           {_expand_measures("last_value(@ IGNORE NULLS) OVER same_clock AS @")}
    FROM counted WINDOW same_clock AS (PARTITION BY meter_id, clock ORDER BY reading_day)
), repaired AS (
    SELECT *, active_power * 1000 / 60 - sub_metering_1 - sub_metering_2 - sub_metering_3 AS sub_metering_4
    FROM carried
)"""

_DAILY_CTE = f"""{_REPAIRED_CTE}, calendar AS (
    SELECT meter_id,
           unnest(generate_series(min(reading_day), max(reading_day), INTERVAL 1 DAY))::DATE AS reading_day
    FROM repaired GROUP BY meter_id
), daily AS (
    SELECT meter_id, reading_day, count(clock) AS readings, {_expand_measures("round(coalesce(sum(@), 0), 6) AS @")},
           round(coalesce(sum(sub_metering_4), 0), 6) AS sub_metering_4
    FROM calendar LEFT JOIN repaired USING (meter_id, reading_day) GROUP BY meter_id, reading_day
)"""

_WEEKS_CTE = f"""{_DAILY_CTE}, whole AS (
    SELECT meter_id, reading_day - dayofweek(reading_day)::INT AS week_start,
           list(active_power ORDER BY reading_day) AS daily_power
    FROM daily GROUP BY meter_id, week_start HAVING count(*) = 7
), weeks AS (
    SELECT meter_id, week_start,
           (row_number() OVER (PARTITION BY meter_id ORDER BY week_start) - 1)::INT AS week_no,
           if(week_no < 159 * count(*) OVER (PARTITION BY meter_id) // 205, 'train', 'test') AS split, daily_power
    FROM whole
), days AS (
    SELECT meter_id, split, week_start, week_start + (horizon - 1)::INT AS reading_day, horizon::INT AS horizon,
           daily_power[horizon] AS power
    FROM (SELECT *, unnest(range(1, 8)) AS horizon FROM weeks)
)"""

REPAIRED_READINGS_SQL = f"""
WITH {_REPAIRED_CTE}
SELECT meter_id, reading_day + clock AS read_at, {_expand_measures("@")}, round(sub_metering_4, 6) AS sub_metering_4,
       (list_count([{_expand_measures("@")}]) - own)::INT AS filled
FROM repaired
"""

DAILY_TOTALS_SQL = f"WITH {_DAILY_CTE} SELECT * FROM daily"

WEEKLY_BLOCKS_SQL = f"WITH {_WEEKS_CTE} SELECT * FROM weeks"

WEEK_TO_WEEK_WINDOWS_SQL = f"""
WITH {_WEEKS_CTE}, runs AS (
    SELECT meter_id, reading_day, list(power) OVER (
        PARTITION BY meter_id ORDER BY reading_day ROWS BETWEEN 7 PRECEDING AND 6 FOLLOWING) AS run
    FROM days WHERE split = 'train'
)
SELECT meter_id, reading_day AS first_target_day, run[1:7] AS inputs, run[8:14] AS targets
FROM runs WHERE len(run) = 14
"""

BASELINE_ERRORS_SQL = f"""
WITH {_WEEKS_CTE}, forecasts AS (
    SELECT weeks.meter_id, weeks.week_start, method, avg(power) AS forecast
    FROM (SELECT *, unnest(['naive', 'moving_average']) AS method, unnest([1, 30]) AS span FROM weeks) weeks
    JOIN days ON days.meter_id = weeks.meter_id AND weeks.week_start - reading_day BETWEEN 1 AND span
    WHERE weeks.split = 'test' GROUP BY weeks.meter_id, weeks.week_start, method, span HAVING count(*) = span
)
SELECT meter_id, method, coalesce(days.horizon, 0) AS horizon, count(*) AS points,
       round(sqrt(avg((forecast - power) ** 2)), 6) AS rmse
FROM forecasts JOIN days USING (meter_id, week_start) GROUP BY meter_id, method, ROLLUP (days.horizon)
"""
