"""DuckDB SQL for parsing and validating engine and garment lines."""

PARSED_LINES_CTE = r"""fields AS (
    SELECT *, string_split(line_text, if(file_name LIKE '%.tsv', chr(9), ',')) AS fields FROM example_lines
), checked AS (
    SELECT *, coalesce(CASE
        WHEN file_name IN ('engine_train.tsv', 'engine_test.tsv')
        THEN len(fields) = 501 AND fields[1] IN ('1', '-1')
             AND list_bool_and([regexp_full_match(x, '-?\d+(\.\d+)?') FOR x IN fields])
        WHEN file_name IN ('garment_train.csv', 'garment_test.csv')
        THEN len(fields) = 785 AND try_cast(fields[1] AS INT) <= 9
             AND list_bool_and([regexp_full_match(x, '\d\d?\d?') AND try_cast(x AS INT) <= 255 FOR x IN fields])
    END, false) AS valid
    FROM fields
), parsed AS (
    SELECT line_id, file_name, valid, CASE WHEN valid THEN try_cast(fields[1] AS INT) END AS label,
           CASE WHEN valid THEN try_cast(fields[2:] AS DOUBLE[]) END AS features
    FROM checked
)"""

LABELLED_VECTORS_SQL = f"WITH {PARSED_LINES_CTE} SELECT * FROM parsed"
