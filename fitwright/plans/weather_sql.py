"""DuckDB SQL equivalents of the weather station jobs."""

from fitwright.plans.weather import COLUMNS


def _expand_columns(template: str, separator: str = ", ") -> str:
    return separator.join(template.replace("@", name) for name in COLUMNS)


_STANDARDIZED_CTE = f"""kept AS (
    SELECT * FROM weather_readings WHERE {_expand_columns("isfinite(@) AND @ <> -9999", " AND ")}
    QUALIFY row_number() OVER (PARTITION BY station_id, observed_at ORDER BY log_id DESC) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY observed_at) - 1 AS position,
           count(*) OVER (PARTITION BY station_id) AS n, if(position < 715 * n // 1000, 'train', 'valid') AS split
    FROM kept
), fitted AS (
    SELECT station_id, {_expand_columns("avg(@) AS @_mean, if(min(@) = max(@), 1, stddev_pop(@)) AS @_deviation")}
    FROM numbered WHERE split = 'train' GROUP BY station_id
), series AS MATERIALIZED (
    SELECT station_id, observed_at, position, split, {_expand_columns("(@ - @_mean) / @_deviation AS @")}, n
    FROM numbered JOIN fitted USING (station_id)
)"""

STANDARDIZED_SERIES_SQL = f"WITH {_STANDARDIZED_CTE} SELECT * EXCLUDE (n) FROM series"

WINDOW_SUMMARIES_SQL = f"""
WITH {_STANDARDIZED_CTE}, steps AS (
    SELECT anchor.station_id, anchor.observed_at AS anchor_at, later.temperature AS target,
           unnest(range(1, 121)) AS k, anchor.position - 726 + 6 * k AS position
    FROM series anchor
    JOIN series later ON later.station_id = anchor.station_id AND later.position = anchor.position + 72
    WHERE anchor.position >= 720
)
SELECT station_id, anchor_at, [{_expand_columns("max(@) FILTER (k = 1)")}] AS first_step,
       [{_expand_columns("max(@) FILTER (k = 120)")}] AS last_step, [{_expand_columns("sum(k * @)")}] AS weighted_sums, target
FROM steps JOIN series USING (station_id, position) GROUP BY station_id, anchor_at, target
"""

NAIVE_ERRORS_SQL = f"""
WITH {_STANDARDIZED_CTE}, forecasts AS (
    SELECT station_id, position + 150 AS position, temperature AS forecast FROM series WHERE position + 6 >= 1440
)
SELECT station_id, split, count(forecast) AS windows, avg(abs(forecast - temperature)) AS mae
FROM series LEFT JOIN forecasts USING (station_id, position) GROUP BY ALL
"""
