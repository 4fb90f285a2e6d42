"""DuckDB SQL equivalents of the ingestion jobs that read text input."""

from regimewatch.plans.shared_sql import INDICATOR_LIST


def _date(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d?-\d\d?') THEN try_cast({expr} AS DATE) END"


def _parse_number_sql(expr: str) -> str:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DOUBLE) END"


def _first_match_position_sql(condition: str) -> str:
    return f"list_position([{condition} FOR name IN fields], true)"


CHECKED_SHEETS = r"""
    SELECT *, [lower(regexp_replace(h, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) FOR h IN coalesce(headers, [])] AS names,
        [h FOR h IN ['date1', 'bond_yield_change', 'date2', 'cds_change', 'date3', 'deficit_change']
            IF list_position(names, h) IS NULL] AS missing
    FROM sheet_headers"""

_ENTRIES = f"""
    SELECT sheet_id, row_no, indicator_name, sheet_name AS country,
        cells[list_position(names, date_header)] AS date_text,
        cells[list_position(names, indicator_name)] AS value_text,
        {_date("date_text")} AS obs_date, {_parse_number_sql("value_text")} AS reading
    FROM (SELECT DISTINCT * FROM sheet_rows) JOIN ({CHECKED_SHEETS}) USING (sheet_id),
        (VALUES ('date1', 'bond_yield_change'), ('date2', 'cds_change'), ('date3', 'deficit_change'))
            AS series(date_header, indicator_name)
    WHERE len(missing) = 0"""

SHEET_VALIDITY = f"""
    SELECT sheet_id, sheet_name, len(missing) = 0 AS is_valid,
        coalesce(array_to_string(missing, ','), '') AS missing_columns
    FROM ({CHECKED_SHEETS})"""

SHEET_READINGS = f"""
    SELECT sheet_id, row_no, indicator_name, country, obs_date, reading
    FROM ({_ENTRIES}) WHERE obs_date IS NOT NULL AND reading IS NOT NULL"""

REJECTED_SHEET_VALUES = f"""
    SELECT sheet_id, row_no, indicator_name, country, date_text, value_text,
        CASE WHEN coalesce(trim(date_text, ' '), '') = '' THEN 'no_date'
            WHEN obs_date IS NULL THEN 'bad_date' WHEN reading IS NULL THEN 'bad_number' END AS reason
    FROM ({_ENTRIES}) WHERE trim(value_text, ' ') <> '' AND reason IS NOT NULL"""

SHEET_PANEL = f"""
    WITH dated AS (SELECT * FROM ({_ENTRIES}) WHERE obs_date IS NOT NULL)
    SELECT sheet_id, obs_date, b.reading AS bond_yield_change, c.reading AS cds_change, d.reading AS deficit_change,
        country
    FROM (FROM dated WHERE indicator_name = 'bond_yield_change') AS b
    FULL JOIN (FROM dated WHERE indicator_name = 'cds_change') AS c USING (sheet_id, country, obs_date)
    FULL JOIN (FROM dated WHERE indicator_name = 'deficit_change') AS d USING (sheet_id, country, obs_date)
    WHERE coalesce({INDICATOR_LIST}) IS NOT NULL"""

_CSV_LINES = """
    SELECT file_id, line_no::INT AS line_no, rtrim(text, chr(13)) AS line,
        [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (
        SELECT file_id, unnest(lines) AS text, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT *, string_split(ltrim(coalesce(csv_text, ''), chr(65279)), chr(10)) AS lines FROM panel_files))"""

_CSV_LAYOUTS = f"""
    SELECT file_id, fields AS names, {_first_match_position_sql("name = 'date'")} AS date_at,
        {_first_match_position_sql("name = 'country'")} AS country_at,
        {_first_match_position_sql("name ILIKE '%bond%' OR name ILIKE '%yield%'")} AS bond_at,
        {_first_match_position_sql("name ILIKE '%cds%'")} AS cds_at, {_first_match_position_sql("name ILIKE '%deficit%'")} AS deficit_at,
        date_at + country_at + bond_at + cds_at + deficit_at IS NOT NULL AS is_usable
    FROM ({_CSV_LINES}) WHERE line_no = 1"""

INDICATOR_COLUMNS = f"""
    SELECT file_id, names[bond_at] AS bond_column, names[cds_at] AS cds_column, names[deficit_at] AS deficit_column,
        is_usable
    FROM ({_CSV_LAYOUTS})"""

_CSV_RECORDS = f"""
    FROM ({_CSV_LINES}) JOIN ({_CSV_LAYOUTS}) USING (file_id)
    WHERE is_usable AND line_no > 1 AND line <> '' AND len(fields) <= len(names)"""

CSV_PANEL = f"""
    SELECT file_id, line_no, {_date("fields[date_at]")} AS obs_date, {_parse_number_sql("fields[bond_at]")} AS bond_yield_change,
        {_parse_number_sql("fields[cds_at]")} AS cds_change, {_parse_number_sql("fields[deficit_at]")} AS deficit_change,
        nullif(fields[country_at], '') AS country
    {_CSV_RECORDS}"""

INFERRED_CSV_DATES = rf"""
    WITH readings AS (
        SELECT file_id, line_no, nullif(fields[date_at], '') AS date_text, trim(date_text, ' ') AS bare,
            if(regexp_full_match(bare, '\d\d?(/\d\d?/|\.\d\d?\.|-\d\d?-)\d{{4}}'),
                regexp_extract_all(bare, '\d+'), NULL) AS parts,
            {_date("bare")} AS year_first,
            try_cast(parts[3] || '-' || parts[1] || '-' || parts[2] AS DATE) AS month_first,
            try_cast(parts[3] || '-' || parts[2] || '-' || parts[1] AS DATE) AS day_first
        {_CSV_RECORDS}
    ), orders AS (
        SELECT file_id,
            ['month_first', 'assumed', 'day_first'][sign(count(day_first) - count(month_first)) + 2] AS chosen
        FROM readings GROUP BY file_id
    )
    SELECT file_id, line_no, date_text,
        coalesce(year_first, if(chosen = 'day_first', day_first, month_first)) AS obs_date,
        CASE WHEN year_first IS NOT NULL THEN 'year_first' WHEN obs_date IS NOT NULL THEN chosen
            WHEN bare <> '' THEN 'unreadable' ELSE 'blank' END AS date_status
    FROM readings JOIN orders USING (file_id)"""
