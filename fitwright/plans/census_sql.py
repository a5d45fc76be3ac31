"""DuckDB SQL reference implementations of the census feature jobs."""

from fitwright.plans.census import CENSUS_COLUMNS, INTEGER_CODE_COLUMNS, NUMERIC_COLUMNS

_COLUMN_ROLES = {
    "record_id": "key",
    **dict.fromkeys(["person_id", "snapshot_date", "source_file"], "excluded"),
    **dict.fromkeys(CENSUS_COLUMNS, "str_categorical"),
    **dict.fromkeys(INTEGER_CODE_COLUMNS, "int_categorical"),
    **dict.fromkeys(NUMERIC_COLUMNS, "numeric"),
    "instance_weight": "weight",
    "income_level": "label",
}

INCOME_LABEL = "(income_level IS DISTINCT FROM ' - 50000.')::INT"

# Unpivot to one row per record and column, with the value cast to a string.
_UNPIVOT_CTE = "cells AS MATERIALIZED ({})".format(
    " UNION ALL ".join(
        f"SELECT record_id, source_file = 'train' AS train, {column_no} AS column_no, '{name}' AS column_name, "
        f"'{role}' AS role, {name}::VARCHAR AS value FROM census_records"
        for column_no, (name, role) in enumerate(_COLUMN_ROLES.items(), start=1)
    )
)

_VOCABULARY_CTE = """vocabulary AS (
    SELECT column_no, column_name, coalesce(value, 'NA') AS category, count(*) AS records,
           (row_number() OVER (PARTITION BY column_no ORDER BY category) - 1)::INT AS code,
           (row_number() OVER (ORDER BY column_no, category) - 1)::INT AS slot
    FROM cells WHERE train AND role LIKE '%categorical' GROUP BY column_no, column_name, category
)"""

COLUMN_PROFILE_SQL = f"""
WITH {_UNPIVOT_CTE}, marked AS (SELECT *, value IS NULL OR (role = 'weight' AND value LIKE '%nan') AS absent FROM cells)
SELECT column_name, column_no, role, count(*) FILTER (absent) AS missing,
       count(DISTINCT if(role = 'weight' AND value = '-0.0', '0.0', value)) FILTER (NOT absent) AS cardinality
FROM marked GROUP BY ALL
"""

CATEGORY_VOCABULARY_SQL = f"WITH {_UNPIVOT_CTE}, {_VOCABULARY_CTE} SELECT column_name, category, code, records FROM vocabulary"

ONE_HOT_FEATURES_SQL = f"""
WITH {_UNPIVOT_CTE}, {_VOCABULARY_CTE}, entries AS (
    SELECT record_id, slot, 1::DOUBLE AS entry
    FROM cells JOIN vocabulary ON cells.column_no = vocabulary.column_no AND coalesce(value, 'NA') = category
    UNION ALL
    SELECT record_id,
           (SELECT count(*) FROM vocabulary) + row_number() OVER (PARTITION BY record_id ORDER BY column_no) - 1,
           coalesce(value::DOUBLE, 0)
    FROM cells WHERE role = 'numeric'
)
SELECT record_id, (SELECT count(*) + 7 FROM vocabulary)::INT AS width,
       coalesce(list(slot::INT ORDER BY slot) FILTER (entry <> 0), []) AS slots,
       coalesce(list(entry ORDER BY slot) FILTER (entry <> 0), []) AS entries
FROM entries GROUP BY record_id
"""

CAPPED_FREQUENCY_INDEX_SQL = f"""
WITH {_UNPIVOT_CTE}, kept AS (
    SELECT column_no, value, row_number() OVER (PARTITION BY column_no ORDER BY count(*) DESC, value) AS place
    FROM cells WHERE train AND value IS NOT NULL GROUP BY column_no, value QUALIFY place <= 4
), indexed AS (
    SELECT record_id, column_no, coalesce(place, 0)::INT AS place, coalesce(size, 0) AS size
    FROM cells LEFT JOIN kept USING (column_no, value)
    LEFT JOIN (SELECT column_no, count(*) AS size FROM kept GROUP BY ALL) USING (column_no)
    WHERE role LIKE '%categorical'
)
SELECT record_id, list(place ORDER BY column_no) AS indexes,
       flatten(list([(slot = place)::INT FOR slot IN range(size + 1)] ORDER BY column_no)) AS indicators
FROM indexed GROUP BY record_id
"""

STANDARD_FEATURES_SQL = f"""
WITH {_UNPIVOT_CTE}, {_VOCABULARY_CTE}, numbers AS (
    SELECT record_id, column_no, train, coalesce(value::DOUBLE, 0) AS x
    FROM cells WHERE role IN ('numeric', 'int_categorical')
), fitted AS (
    SELECT column_no, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
    FROM numbers WHERE train GROUP BY ALL
), encoded AS (
    SELECT record_id, column_no, (x - mean) / deviation AS x FROM numbers JOIN fitted USING (column_no)
    UNION ALL
    SELECT record_id, cells.column_no, code
    FROM cells LEFT JOIN vocabulary ON cells.column_no = vocabulary.column_no AND coalesce(value, 'NA') = category
    WHERE role = 'str_categorical'
)
SELECT record_id, any_value({INCOME_LABEL}) AS label, (count(*) - count(x))::INT AS unseen,
       CASE WHEN count(*) = count(x) THEN list(x ORDER BY column_no) END AS features
FROM encoded JOIN census_records USING (record_id) GROUP BY record_id
"""

SOURCE_FEATURES_SQL = f"""
WITH {_UNPIVOT_CTE}, names AS (
    SELECT DISTINCT column_no, if(role = 'numeric', column_name, column_name || '#' || value) AS name
    FROM cells WHERE role = 'numeric' OR (role LIKE '%categorical' AND train AND value IS NOT NULL)
), numbered AS (SELECT name, row_number() OVER (ORDER BY column_no, name) - 1 AS slot FROM names)
SELECT split_part(name, '#', 1) AS source_feature, (row_number() OVER (ORDER BY min(slot)))::INT AS source_no,
       min(slot)::INT AS first_slot, count(*)::INT AS slots
FROM numbered GROUP BY source_feature
"""
