"""DuckDB reference queries for the jobs in `loading`."""

from riskqueue.schema import ACCOUNT_COLUMNS, ACCOUNT_SCHEMA, AMOUNT_COLUMNS
from riskqueue.sources.records import HEADER_NAMES

_WHITESPACE_CHARS = "chr(32) || chr(9) || chr(11) || chr(12) || chr(13)"
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_TEXT_FIELD_EXPRS = ", ".join(
    f"nullif(nullif(nullif(fields[list_position(names, '{header}')], ''), 'NA'), 'NaN') AS {name}"
    for name, header in zip(ACCOUNT_COLUMNS, HEADER_NAMES, strict=True)
)
_CASTS = {
    field.name: f"try_cast(texts.{field.name} AS {field.dataType.simpleString()})"
    for field in ACCOUNT_SCHEMA
}
_IS_VALID = " AND ".join(
    f"(texts.{name} IS NULL OR coalesce(isfinite({cast}::DOUBLE), false) "
    f"AND regexp_full_match(texts.{name}, '{_DECIMAL_PATTERN if name in AMOUNT_COLUMNS else _INTEGER_PATTERN}'))"
    for name, cast in _CASTS.items()
)

VALIDATED_LINES_CTE = f"""
split_lines AS (
    SELECT *, [
        trim(regexp_replace(trim(field, {_WHITESPACE_CHARS}), '^"(.*)"$', '\\1'), {_WHITESPACE_CHARS})
        FOR field IN regexp_extract_all(
            regexp_replace(line_text, '^' || chr(65279), '') || ',', '((?:[^,"]|"[^"]*")*),', 1
        )
    ] AS fields, regexp_full_match(line_text, '([^"]|"[^"]*")*') AS is_closed
    FROM account_lines
),
headers AS (
    SELECT file_name, [if(name = 'PAY_1', 'PAY_0', name) FOR name IN fields] AS names
    FROM split_lines
    WHERE line_no = 1 AND is_closed AND list_sort(names) = list_sort({list(HEADER_NAMES)})
),
texts AS (
    SELECT file_name, line_no, line_text, names, fields, is_closed, {_TEXT_FIELD_EXPRS}
    FROM split_lines LEFT JOIN headers USING (file_name)
    WHERE line_no > 1 AND trim(line_text, {_WHITESPACE_CHARS}) <> ''
),
typed AS (
    SELECT {", ".join(f"{cast} AS {name}" for name, cast in _CASTS.items())},
        file_name, line_no, line_text,
        CASE
            WHEN names IS NULL THEN 'bad_header'
            WHEN NOT is_closed OR len(fields) <> 25 THEN 'field_count'
            WHEN NOT ({_IS_VALID}) THEN 'bad_value'
            WHEN texts.id IS NULL THEN 'no_id'
        END AS fault
    FROM texts
),
checked_lines AS (
    SELECT * EXCLUDE (fault), coalesce(fault, CASE WHEN row_number() OVER (
        PARTITION BY id, fault ORDER BY file_name DESC, line_no DESC
    ) > 1 THEN 'superseded' END) AS reason
    FROM typed
)"""

LOADED_ACCOUNTS = f"""
WITH {VALIDATED_LINES_CTE}
SELECT * EXCLUDE (line_text, reason) FROM checked_lines WHERE reason IS NULL
"""

REJECTED_LINES = f"""
WITH {VALIDATED_LINES_CTE}
SELECT file_name, line_no, reason, line_text FROM checked_lines WHERE reason IS NOT NULL
"""
