"""DuckDB SQL reference implementations of the evaluation jobs. ROC AUC uses midranks, as in the Mann-Whitney test."""

from fitwright.plans.census_sql import INCOME_LABEL

# Parquet statistics exclude NaN, so a range filter alone would not remove NaN scores in DuckDB.
HAS_VALID_SCORE = "isfinite(score) AND score BETWEEN 0 AND 1"

LATEST_PREDICTIONS_CTE = """newest AS (
    SELECT * FROM prediction_log
    QUALIFY row_number() OVER (PARTITION BY model_name, epoch_no, record_id ORDER BY prediction_id DESC) = 1
)"""

_EVALUATION_CTES = f"""{LATEST_PREDICTIONS_CTE}, scores AS (
    SELECT model_name, epoch_no, score, {INCOME_LABEL} AS label, instance_weight,
           -ln(least(greatest(if(label = 1, score, 1 - score), 1e-7), 1 - 1e-7)) AS loss
    FROM newest JOIN census_records USING (record_id) WHERE {HAS_VALID_SCORE}
), powers AS (
    SELECT *, [exp(x - list_max(logits)) FOR x IN logits] AS powers
    FROM newest WHERE len(logits) = 7 AND len([x FOR x IN logits IF isfinite(x)]) = 7
), softmax AS (
    SELECT *, [round(x / list_sum(powers), 9) FOR x IN powers] AS probabilities,
           list_position(logits, list_max(logits)) - 1 AS predicted
    FROM powers
), classes AS (
    SELECT model_name, epoch_no, probabilities, predicted, instance_weight,
           list_position(['divorced', 'engaged', 'married', 'partnered', 'separated', 'single', 'widowed'],
                         trim(marital_stat, ' ')) - 1 AS label,
           list_max(logits) - logits[label + 1] + ln(list_sum(powers)) AS loss
    FROM softmax JOIN census_records USING (record_id) WHERE label IS NOT NULL
), curve AS (
    SELECT model_name, epoch_no, score AS threshold, sum(label) AS gained,
           (sum(sum(label)) OVER downward)::BIGINT AS tp, (sum(sum(1 - label)) OVER downward)::BIGINT AS fp,
           tp / nullif(sum(sum(label)) OVER run, 0) AS tpr, fp / nullif(sum(sum(1 - label)) OVER run, 0) AS fpr,
           tp / (tp + fp) AS "precision"
    FROM scores GROUP BY model_name, epoch_no, score
    WINDOW run AS (PARTITION BY model_name, epoch_no),
           downward AS (PARTITION BY model_name, epoch_no ORDER BY score DESC)
)"""

_AUC_EXPR = """(sum(label * midrank) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0)"""


def _build_midrank_sql(partition_by: str) -> str:
    tie_count = f"count(*) OVER (PARTITION BY {partition_by}, score)"
    return f"rank() OVER (PARTITION BY {partition_by} ORDER BY score) + ({tie_count} - 1) / 2 AS midrank"


THRESHOLD_METRICS_SQL = f"""
WITH {_EVALUATION_CTES}
SELECT model_name, epoch_no,
       count(*) FILTER (score > 0.5 AND label = 1) AS tp, count(*) FILTER (score > 0.5 AND label = 0) AS fp,
       count(*) FILTER (score <= 0.5 AND label = 0) AS tn, count(*) FILTER (score <= 0.5 AND label = 1) AS fn,
       (tp + tn) / count(*) AS accuracy, tp / greatest(tp + fp, 1) AS "precision",
       tp / greatest(tp + fn, 1) AS recall
FROM scores GROUP BY model_name, epoch_no
"""

ROC_CURVE_SQL = f"WITH {_EVALUATION_CTES} SELECT * EXCLUDE (gained) FROM curve"

LEADERBOARD_SQL = f"""
WITH {_EVALUATION_CTES}, areas AS (
    SELECT model_name, epoch_no, count(*) AS examples, avg(((score > 0.5) = (label = 1))::INT) AS accuracy,
           {_AUC_EXPR} AS auc, 2 * auc - 1 AS gini
    FROM (SELECT *, {_build_midrank_sql("model_name, epoch_no")} FROM scores) GROUP BY model_name, epoch_no
), precisions AS (
    SELECT model_name, epoch_no, sum(gained * "precision") / nullif(sum(gained), 0) AS average_precision
    FROM curve GROUP BY ALL
)
SELECT *, CASE WHEN auc IS NOT NULL THEN rank() OVER (ORDER BY round(auc, 9) DESC NULLS LAST) END::INT AS rank
FROM areas JOIN precisions USING (model_name, epoch_no)
"""

STOPPING_EPOCHS_SQL = f"""
WITH {_EVALUATION_CTES}, epochs AS (
    SELECT model_name, epoch_no, round(avg(loss), 9) AS loss FROM scores WHERE epoch_no >= 1 GROUP BY ALL
), records AS (
    SELECT *, min(loss) OVER (PARTITION BY model_name ORDER BY epoch_no) AS record FROM epochs
), stops AS (
    SELECT model_name, min(epoch_no) FILTER (stale) AS first_stale, max(epoch_no) AS last_epoch
    FROM (SELECT *, record = lag(record, 5) OVER (PARTITION BY model_name ORDER BY epoch_no) AS stale FROM records)
    GROUP BY model_name
)
SELECT model_name, coalesce(first_stale, last_epoch) AS stop_epoch, first_stale IS NOT NULL AS stopped_early,
       first(epoch_no ORDER BY loss, epoch_no) AS best_epoch, min(loss) AS best_loss
FROM epochs JOIN stops USING (model_name) WHERE epoch_no <= coalesce(first_stale, last_epoch) GROUP BY ALL
"""

SOFTMAX_SQL = f"""
WITH {_EVALUATION_CTES} SELECT model_name, epoch_no, record_id, probabilities, predicted FROM softmax
"""

CONFUSION_MATRIX_SQL = f"""
WITH {_EVALUATION_CTES}, grid AS (
    SELECT model_name, epoch_no, accuracy, (cell // 7)::INT AS label, (cell % 7)::INT AS predicted
    FROM (SELECT model_name, epoch_no, avg((label = predicted)::INT) AS accuracy, unnest(range(49)) AS cell
          FROM classes GROUP BY model_name, epoch_no)
)
SELECT model_name, epoch_no, label AS actual, predicted, count(loss) AS examples, accuracy
FROM grid LEFT JOIN classes USING (model_name, epoch_no, label, predicted) GROUP BY ALL
"""

_ONE_VS_REST_CTE = """versus_rest AS (
    SELECT model_name, epoch_no, class_no, (label = class_no)::INT AS label, probabilities[class_no + 1] AS score
    FROM (SELECT *, unnest(range(7))::INT AS class_no FROM classes)
)"""

CLASS_CURVES_SQL = f"""
WITH {_EVALUATION_CTES}, {_ONE_VS_REST_CTE}
SELECT DISTINCT model_name, epoch_no, class_no, score AS threshold,
       (sum(label) OVER (class ORDER BY score DESC))::BIGINT AS tp,
       (sum(1 - label) OVER (class ORDER BY score DESC))::BIGINT AS fp,
       tp / nullif(sum(label) OVER class, 0) AS tpr, fp / nullif(sum(1 - label) OVER class, 0) AS fpr,
       tp / (tp + fp) AS "precision"
FROM versus_rest WINDOW class AS (PARTITION BY model_name, epoch_no, class_no)
"""

CLASS_AREAS_SQL = f"""
WITH {_EVALUATION_CTES}, {_ONE_VS_REST_CTE}, areas AS (
    SELECT model_name, epoch_no, class_no, sum(label)::BIGINT AS positives, {_AUC_EXPR} AS auc, 2 * auc - 1 AS gini
    FROM (SELECT *, {_build_midrank_sql("model_name, epoch_no, class_no")} FROM versus_rest)
    GROUP BY model_name, epoch_no, class_no
)
SELECT *, avg(auc) OVER (PARTITION BY model_name, epoch_no) AS mean_auc FROM areas
"""

LOG_LOSS_SQL = f"""
WITH {_EVALUATION_CTES}, losses AS (
    SELECT model_name, epoch_no, 'binary' AS task, loss, instance_weight FROM scores
    UNION ALL SELECT model_name, epoch_no, 'multiclass', loss, instance_weight FROM classes
)
SELECT model_name, epoch_no, task, count(*) AS examples, avg(loss) AS log_loss,
       sum(weight * loss) / nullif(sum(weight), 0) AS weighted_loss
FROM (SELECT *, if(isfinite(instance_weight) AND instance_weight > 0, instance_weight, 0) AS weight FROM losses)
GROUP BY ALL
"""
