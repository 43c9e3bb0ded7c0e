"""Reference SQL for the jobs in ``csv_deliveries`` that process ingested raw CSV lines."""

_NULL_TOKENS = """('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
                      '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""
_IS_INTEGER = r"regexp_full_match(value, ' *[+-]?\d+ *')"
_IS_NUMBER = r"regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
_FIELD_PATTERN = '"(?:[^"]|"")*"(?:[^,"][^,]*)?|[^,"][^,]*|'
_QUOTED_FIELD_PATTERN = '^"((?:[^"]|"")*)"(.*)$'

PARSED_LINES_CTE = f"""
WITH lines AS (
    SELECT *,
           NOT regexp_full_match(line_text || ',', '(?:(?:{_FIELD_PATTERN}),)*') AS has_open_quote,
           regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1) AS fields
    FROM (SELECT true AS is_train, * FROM train_csv_lines UNION ALL SELECT false, * FROM score_csv_lines)
), headers AS (
    SELECT DISTINCT is_train, fields AS names FROM lines WHERE line_no = 1
), data_lines AS (
    SELECT *, CASE WHEN has_open_quote THEN 'open_quote' WHEN len(fields) > len(names) THEN 'extra_fields' END AS fault
    FROM lines JOIN headers USING (is_train)
    WHERE line_no > 1 AND line_text <> ''
), header_columns AS (
    SELECT is_train, CAST(generate_subscripts(names, 1) AS INTEGER) AS position, unnest(names) AS column_name
    FROM headers
), cells AS (
    SELECT is_train, line_id, position, lower(column_name) AS name, fields[position] AS field,
           CASE WHEN field LIKE '"%'
                THEN replace(regexp_extract(field, '{_QUOTED_FIELD_PATTERN}', 1), '""', '"') || regexp_extract(field, '{_QUOTED_FIELD_PATTERN}', 2)
                ELSE field END AS unquoted,
           CASE WHEN unquoted NOT IN {_NULL_TOKENS} THEN unquoted END AS value
    FROM data_lines JOIN header_columns USING (is_train)
    WHERE fault IS NULL
), bad_numbers AS (
    SELECT DISTINCT is_train, line_id, 'bad_number' AS number_fault
    FROM cells
    WHERE name = 'outlet_establishment_year' AND NOT {_IS_INTEGER}
       OR name IN ('item_weight', 'item_visibility', 'item_mrp', 'item_outlet_sales') AND NOT {_IS_NUMBER}
)
"""

REJECTED_LINES = f"""
{PARSED_LINES_CTE}
SELECT is_train, line_id, file_name, line_no, line_text, coalesce(fault, number_fault) AS reason
FROM data_lines LEFT JOIN bad_numbers USING (is_train, line_id)
WHERE reason IS NOT NULL
"""

COLUMN_PROFILE = f"""
{PARSED_LINES_CTE}
SELECT is_train, position, column_name,
       count(line_id) - count(value) AS n_null,
       count(*) FILTER ({_IS_INTEGER}) AS n_integer,
       count(*) FILTER ({_IS_NUMBER} AND NOT {_IS_INTEGER}) AS n_decimal,
       count(*) FILTER (NOT {_IS_NUMBER}) AS n_text,
       CASE WHEN n_text > 0 THEN 'string' WHEN n_integer > 0 AND n_decimal = 0 THEN 'integer' ELSE 'double' END
           AS inferred_type
FROM header_columns LEFT JOIN cells USING (is_train, position)
GROUP BY is_train, position, column_name
"""
