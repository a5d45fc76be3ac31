"""DuckDB SQL equivalents of the air route traffic jobs."""

ROUTE_SERIES_CTE = """series AS (
    SELECT route_id, travel_date, passengers AS y,
           row_number() OVER (PARTITION BY route_id ORDER BY travel_date) - 1 AS t,
           if(t < 1000, 'train', 'valid') AS split
    FROM (SELECT DISTINCT * FROM route_traffic WHERE passengers IS NOT NULL)
)"""

_FORECASTS_CTE = f"""{ROUTE_SERIES_CTE}, changes AS (
    SELECT *, coalesce(y::BIGINT - lag(y, 365) OVER (PARTITION BY route_id ORDER BY t), 0) AS d FROM series
), forecasts AS (
    SELECT route_id, travel_date, y AS actual, d AS seasonal_diff, (lag(y) OVER route)::DOUBLE AS naive,
           CASE WHEN t >= 30 THEN avg(y) OVER (route ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
           END AS moving_average,
           avg(d) OVER (route ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS trend,
           trend + lag(y, 365) OVER route AS seasonal_average,
           CASE WHEN t >= 370 THEN trend + avg(y) OVER (route ROWS BETWEEN 370 PRECEDING AND 366 PRECEDING)
           END AS seasonal_smooth, t
    FROM changes WINDOW route AS (PARTITION BY route_id ORDER BY t)
)"""

SEASONAL_FORECASTS_SQL = (
    f"WITH {_FORECASTS_CTE} SELECT * EXCLUDE (trend, t) FROM forecasts"
)

BACKTEST_ERRORS_SQL = f"""
WITH {_FORECASTS_CTE}, errors AS (
    SELECT route_id, method, actual, forecast - actual AS e
    FROM forecasts UNPIVOT (forecast FOR method IN (naive, moving_average, seasonal_average, seasonal_smooth))
    WHERE t >= 1000
)
SELECT route_id, method, count(*) AS points, avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(mse) AS rmse,
       1 - mse / nullif(var_pop(actual), 0) AS r2, avg(if(abs(e) <= 1, e * e / 2, abs(e) - 0.5)) AS huber
FROM errors GROUP BY route_id, method
"""

LOOKBACK_WINDOWS_SQL = f"""
WITH {ROUTE_SERIES_CTE}
SELECT route_id, travel_date, split,
       list(y) OVER (PARTITION BY route_id, split ORDER BY t ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS inputs,
       y AS target
FROM series QUALIFY len(inputs) = 30
"""

SHIFTED_SEQUENCES_SQL = f"""
WITH {ROUTE_SERIES_CTE}, parts AS (
    SELECT route_id, split, list(y ORDER BY t) AS z, list(travel_date ORDER BY t) AS dates,
           unnest(range((count(*) - 1) // 30)) AS k
    FROM series GROUP BY route_id, split
)
SELECT route_id, split, k::INT AS window_no, dates[30 * k + 1] AS start_date,
       z[30 * k + 1:30 * k + 30] AS inputs, z[30 * k + 2:30 * k + 31] AS targets
FROM parts
"""

SCALED_MONTHS_SQL = f"""
WITH {ROUTE_SERIES_CTE}, months AS (
    SELECT route_id, date_trunc('month', travel_date)::DATE AS month_start, sum(y)::BIGINT AS passengers,
           if(row_number() OVER (PARTITION BY route_id ORDER BY month_start)
              <= 67 * count(*) OVER (PARTITION BY route_id) // 100, 'train', 'test') AS split
    FROM series GROUP BY route_id, month_start
), fitted AS (
    SELECT route_id, min(passengers) AS low, greatest(max(passengers) - low, 1) AS span
    FROM months WHERE split = 'train' GROUP BY route_id
)
SELECT route_id, month_start, split, passengers, (passengers - low) / span AS scaled, passengers AS restored
FROM months JOIN fitted USING (route_id)
"""
