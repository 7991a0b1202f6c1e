"""Reference SQL (DuckDB dialect) for the CSV line jobs."""

from __future__ import annotations

from .csv_lines import YELLOW_CSV_COLUMNS

_LINES = """
  SELECT l.file_name, l.line_no, l.line, t.text, string_split(t.text, ',') AS fields,
         h.text AS header_text, string_split(h.text, ',') AS header
  FROM trip_csv_lines l,
       LATERAL (SELECT regexp_replace(l.line, '\\r$', '') AS text) t
  LEFT JOIN (SELECT file_name, regexp_replace(line, '\\r$', '') AS text FROM trip_csv_lines
             WHERE line_no = 1) h ON h.file_name = l.file_name"""


def _value(name: str, spark_type: str) -> tuple[str, str]:
    raw = f"fields[list_position(header, '{name}')]"
    present = f"(coalesce({raw}, '') NOT IN ('', 'NA'))"
    if spark_type == "bigint":
        ok = f"regexp_matches({raw}, '^[+-]?\\d+(\\.0+)?$')"
        val = f"TRY_CAST(regexp_replace({raw}, '\\.0+$', '') AS BIGINT)"
    elif spark_type == "double":
        ok = f"regexp_matches({raw}, '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$')"
        val = f"TRY_CAST({raw} AS DOUBLE)"
    elif spark_type == "timestamp_ntz":
        ok = f"regexp_matches({raw}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$')"
        val = f"TRY_CAST({raw} AS TIMESTAMP)"
    else:
        ok = "TRUE"
        val = raw
    value = f"CASE WHEN {present} AND {ok} THEN {val} END"
    bad = f"({present} AND ({value}) IS NULL)"
    return value, bad


def _classified() -> str:
    values, bads = [], []
    for name, t in YELLOW_CSV_COLUMNS:
        v, b = _value(name, t)
        values.append(f"{v} AS {name}")
        bads.append(b)
    missing = " OR ".join(f"list_position(header, '{n}') IS NULL" for n, _ in YELLOW_CSV_COLUMNS)
    valid = (f"line_no > 1 AND header IS NOT NULL AND text <> '' AND text <> header_text "
             f"AND NOT ({missing}) AND len(fields) = len(header) AND NOT ({' OR '.join(bads)})")
    return f"""
    SELECT file_name, line_no, {', '.join(values)}, ({valid}) AS valid
    FROM ({_LINES}) x"""


_COLS = ", ".join(n for n, _ in YELLOW_CSV_COLUMNS)

CSV_SCAN_SQL = f"""
SELECT file_name, line_no, {_COLS} FROM ({_classified()}) c WHERE valid"""

CSV_ROW_COUNT_SQL = f"""
SELECT l.file_name, l.line_count, l.record_count, coalesce(v.valid_count, 0) AS valid_count
FROM (SELECT file_name, count(*) AS line_count,
             count(*) FILTER (WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> '')
               AS record_count
      FROM trip_csv_lines GROUP BY 1) l
LEFT JOIN (SELECT file_name, count(*) AS valid_count FROM ({_classified()}) c
           WHERE valid GROUP BY 1) v USING (file_name)"""

CSV_TO_RELATIONAL_SQL = f"""
SELECT {_COLS} FROM ({_classified()}) c WHERE valid"""

CSV_SAMPLED_SCHEMA_SQL = f"""
WITH lines AS ({_LINES}),
sample AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS rn FROM lines
    WHERE line_no > 1 AND text <> '' AND text <> header_text AND len(fields) = len(header)) s
  WHERE rn <= 100),
cells AS (
  SELECT file_name, CAST(p AS INTEGER) AS position, header[p] AS column_name,
         CASE WHEN fields[p] NOT IN ('', 'NA') THEN fields[p] END AS value
  FROM sample, range(1, len(header) + 1) AS r(p))
SELECT h.file_name, h.position, h.column_name, coalesce(t.inferred_type, 'string') AS inferred_type
FROM (SELECT file_name, CAST(p AS INTEGER) AS position, header[p] AS column_name
      FROM lines, range(1, len(header) + 1) AS r(p) WHERE line_no = 1) h
LEFT JOIN (SELECT file_name, position,
  CASE WHEN count(value) = 0 THEN 'string'
       WHEN bool_and(value IS NULL OR (regexp_matches(value, '^[+-]?\\d+$')
                                       AND TRY_CAST(value AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and(value IS NULL OR regexp_matches(value,
                     '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$')) THEN 'double'
       WHEN bool_and(value IS NULL OR (regexp_matches(value,
                     '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$')
                     AND TRY_CAST(value AS TIMESTAMP) IS NOT NULL)) THEN 'timestamp_ntz'
       ELSE 'string' END AS inferred_type
FROM cells GROUP BY 1, 2) t ON h.file_name = t.file_name AND h.position = t.position"""


def _reasons() -> str:
    values, bads = [], []
    for name, t in YELLOW_CSV_COLUMNS:
        v, b = _value(name, t)
        bads.append(b)
    missing = " OR ".join(f"list_position(header, '{n}') IS NULL" for n, _ in YELLOW_CSV_COLUMNS)
    return f"""
    SELECT file_name, line_no, line,
      CASE WHEN line_no = 1 THEN 'header'
           WHEN header IS NULL THEN 'no_header'
           WHEN text = '' THEN 'empty'
           WHEN text = header_text THEN 'repeated_header'
           WHEN {missing} THEN 'header_missing_column'
           WHEN len(fields) <> len(header) THEN 'field_count'
           WHEN {' OR '.join(bads)} THEN 'unparsable' END AS reason
    FROM ({_LINES}) x"""


CSV_QUARANTINE_SQL = f"""
SELECT file_name, line_no, line, reason FROM ({_reasons()}) r WHERE reason IS NOT NULL"""
