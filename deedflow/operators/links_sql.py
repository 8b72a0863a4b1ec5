"""DuckDB SQL stating what the fetch and listing operators return.

Index-page link extraction parses HTML and has no SQL statement; it is tested
against a direct Python walk of the pages instead.
"""

from __future__ import annotations

from deedflow.operators.sheets_sql import decoder_of, suffix_of

FILE_NAME = "regexp_extract(url, '[^/]*$')"

PATH_PARTS_SQL = (
    f"SELECT seq, file_name, {suffix_of('file_name')} AS suffix, "
    f"left(file_name, length(file_name) - length({suffix_of('file_name')})) AS stem "
    f"FROM (SELECT seq, {FILE_NAME} AS file_name FROM fetch_responses) f"
)

LAND_RESPONSES_SQL = (
    "SELECT file_name, max(seq) AS seq, arg_max(url, seq) AS url, arg_max(status, seq) AS status, "
    "arg_max(content, seq) AS content "
    f"FROM (SELECT *, {FILE_NAME} AS file_name FROM fetch_responses) f GROUP BY file_name"
)

LANDING_STREAM_SQL = (
    "SELECT file_name, max(seq) AS seq, arg_max(url, seq) AS url, arg_max(octet_length(content), seq) AS content_bytes "
    f"FROM (SELECT *, {FILE_NAME} AS file_name FROM fetch_responses WHERE status = 200) f GROUP BY file_name"
)

FETCH_AUDIT_SQL = (
    "SELECT url, count(*) AS attempts, count(*) FILTER (WHERE status = 200) AS successes, max(seq) AS last_seq, "
    "arg_max(status, seq) AS last_status, arg_max(fetched_at, seq) AS last_fetched_at, "
    "arg_max(status = 200 AND content IS NOT NULL, seq) AS landed FROM fetch_responses GROUP BY url"
)

LIST_SOURCE_FILES_SQL = (
    "SELECT substr(path, 14) AS file_name, size_bytes FROM raw_files "
    "WHERE starts_with(path, '/landing/raw/') AND length(path) > 13 AND strpos(substr(path, 14), '/') = 0"
)

ROUTE_BY_EXTENSION_SQL = (
    f"SELECT file_name, {decoder_of('file_name')} AS decoder, {decoder_of('file_name')} IS NULL AS skipped "
    f"FROM ({LIST_SOURCE_FILES_SQL}) l"
)

LANDING_INVENTORY_SQL = (
    "SELECT coalesce(a.file_name, b.file_name) AS file_name, a.file_name IS NOT NULL AS landed, "
    "b.file_name IS NOT NULL AS listed, b.size_bytes "
    f"FROM (SELECT DISTINCT {FILE_NAME} AS file_name FROM fetch_responses) a "
    f"FULL OUTER JOIN ({LIST_SOURCE_FILES_SQL}) b ON a.file_name = b.file_name"
)

SORT_VALUES_SQL = (
    "SELECT file_name, CAST(row_number() OVER (ORDER BY file_name COLLATE C) AS INTEGER) AS position "
    f"FROM ({LIST_SOURCE_FILES_SQL}) l"
)
