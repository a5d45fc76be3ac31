"""DuckDB SQL equivalents of the scoring jobs."""

from fitwright.plans.evaluation_sql import HAS_VALID_SCORE, LATEST_PREDICTIONS_CTE


def _percentile_sql(partition_by: str) -> str:
    zero_based_rank = (
        f"(rank() OVER (PARTITION BY {partition_by} ORDER BY score DESC) - 1)"
    )
    denominator = f"greatest(count(*) OVER (PARTITION BY {partition_by}) - 1, 1)"
    return f"greatest(1, (100 * {zero_based_rank} + {denominator} - 1) // {denominator})::INT AS percentile"


FEATURE_TABLE_SQL = """
SELECT person_id, snapshot_date, education, weeks_worked_in_year, age, capital_gains, dividends_from_stocks
FROM census_records SEMI JOIN score_population USING (person_id, snapshot_date)
QUALIFY count(*) OVER (PARTITION BY person_id, snapshot_date) = 1
"""

SCORE_TABLE_SQL = f"""
WITH accounts AS (
    SELECT person_id, snapshot_date, min(account_id) AS account_id FROM score_population GROUP BY ALL
), scores AS (
    SELECT snapshot_date, person_id, account_id, model_name, score
    FROM prediction_log JOIN census_records USING (record_id) JOIN accounts USING (person_id, snapshot_date)
    WHERE epoch_no = 0 AND {HAS_VALID_SCORE}
    QUALIFY row_number() OVER (PARTITION BY model_name, person_id, snapshot_date ORDER BY prediction_id DESC) = 1
)
SELECT *, {_percentile_sql("model_name, snapshot_date")}, (percentile <= 20)::INT AS decision,
       '2024-01-15 06:00:00' AS processed_at
FROM scores
"""

DECISIONS_SQL = f"""
WITH {LATEST_PREDICTIONS_CTE}
SELECT model_name, epoch_no, record_id, score, {_percentile_sql("model_name, epoch_no")},
       (score > 0.5)::INT AS by_class, (score >= 0.5)::INT AS by_score, (percentile <= 20)::INT AS by_percentile
FROM newest WHERE {HAS_VALID_SCORE}
"""

CURRENT_SCORES_SQL = f"""
SELECT model_name, epoch_no, record_id, prediction_id, score, scored_at
FROM prediction_log WHERE {HAS_VALID_SCORE}
QUALIFY row_number() OVER (PARTITION BY model_name, epoch_no, record_id ORDER BY prediction_id DESC) = 1
"""
