"""DuckDB SQL for building the garment image tensors."""

from fitwright.plans.example_lines_sql import PARSED_LINES_CTE

IMAGE_TENSORS_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT line_id,
       CASE WHEN file_name = 'garment_test.csv' THEN 'test'
            WHEN row_number() OVER (file ORDER BY line_id) <= count(*) OVER file // 12 THEN 'valid'
            ELSE 'train' END AS split,
       label, [[features[28 * i + j + 1] / 255 FOR j IN range(28)] FOR i IN range(28)] AS image
FROM parsed WHERE valid AND file_name LIKE 'garment%' WINDOW file AS (PARTITION BY file_name)
"""
