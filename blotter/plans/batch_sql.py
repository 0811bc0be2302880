"""DuckDB statements of what each batch query in ``batch.py`` returns.

Each statement reads the deployment's tables as views under their table
names and states what the query returns, independently of the Spark plan.
Tests run both and compare. ``with_parsing`` prefixes the shared steps:
code-table scan, code keys, positional fields and typed incidents.
"""

from __future__ import annotations

# Default code key: trimmed, zero-padded to four characters, empty is NULL.
_CODE_KEY = """CASE WHEN regexp_replace({c}, '^\\s+|\\s+$', '', 'g') = '' THEN NULL
      WHEN length(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) < 4
        THEN lpad(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), 4, '0')
      ELSE regexp_replace({c}, '^\\s+|\\s+$', '', 'g') END"""

# Integer code key: optional sign and digits within INT range, as text.
_COMPAT_KEY = "CAST(TRY_CAST(regexp_extract({c}, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS INTEGER) AS VARCHAR)"

_CSV_FIELD = '("(?:[^"]|"")*"|[^,]*)'
_CODE_LINE = f"^([^,]*),{_CSV_FIELD},{_CSV_FIELD},([^,]*)$"


def _unquote(expr: str) -> str:
    return f"""CASE WHEN {expr} LIKE '"%"' AND length({expr}) >= 2
      THEN replace({expr}[2:length({expr}) - 1], '""', '"') ELSE {expr} END"""


PARSING_SQL = f"""
code_scan AS (
  SELECT regexp_extract(value, '{_CODE_LINE}', 1) AS code,
         {_unquote(f"regexp_extract(value, '{_CODE_LINE}', 2)")} AS primary_description,
         {_unquote(f"regexp_extract(value, '{_CODE_LINE}', 3)")} AS secondary_description,
         regexp_extract(value, '{_CODE_LINE}', 4) AS index_code
  FROM offence_code_lines WHERE line_no > 1
),
dim AS (
  SELECT {_CODE_KEY.format(c='code')} AS code, index_code, primary_description, secondary_description
  FROM code_scan
),
dim_compat AS (
  SELECT {_COMPAT_KEY.format(c='code')} AS code, index_code, primary_description, secondary_description
  FROM code_scan
),
named AS (
  SELECT *, f[1] AS id_text, f[2] AS date_text, f[3] AS code_text,
         f[4] AS arrest_text, f[5] AS domestic_text, f[6] AS district_text
  FROM (SELECT *, string_split(value, ',') AS f FROM source_lines)
),
typed AS (
  SELECT *,
    CASE WHEN regexp_matches(id_text, '^\\s*[0-9]+(\\.[0-9]+)?\\s*$')
         THEN TRY_CAST(regexp_extract(id_text, '([0-9]+)', 1) AS INTEGER) END AS id,
    CASE WHEN regexp_matches(date_text,
              '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?Z?)?$')
         THEN TRY_CAST(substr(date_text, 1, 10) || ' ' ||
              coalesce(nullif(regexp_extract(date_text, '^.{{10}}[T ]([0-9:]{{8}}(\\.[0-9]+)?)', 1), ''), '00:00:00')
              AS TIMESTAMP) END AS ts,
    {_CODE_KEY.format(c='code_text')} AS code_default,
    {_COMPAT_KEY.format(c='code_text')} AS code_compat,
    coalesce(arrest_text = 'True', false) AS arrest,
    coalesce(domestic_text = 'True', false) AS domestic,
    district_text AS district
  FROM named
),
incidents AS (
  SELECT *, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, code_default AS code FROM typed
),
incidents_compat AS (
  SELECT *, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, code_compat AS code FROM typed
),
enriched AS (
  SELECT i.*, d.index_code, d.primary_description, d.secondary_description
  FROM incidents i LEFT JOIN dim d ON i.code = d.code
),
enriched_compat AS (
  SELECT i.*, d.index_code, d.primary_description, d.secondary_description
  FROM incidents_compat i LEFT JOIN dim_compat d ON i.code = d.code
),
daily AS (
  SELECT CAST(ts AS DATE) AS day, coalesce(district, 'null') AS district, coalesce(code, 'null') AS category,
         count(id) AS total, count(*) FILTER (WHERE domestic) AS domestic,
         count(*) FILTER (WHERE arrest) AS arrested, count(*) FILTER (WHERE index_code = 'I') AS fbi
  FROM enriched WHERE ts IS NOT NULL GROUP BY 1, 2, 3
),
daily_compat AS (
  SELECT CAST(ts AS DATE) AS day, coalesce(district, 'null') AS district, coalesce(code, 'null') AS category,
         count(id) AS total, count(*) FILTER (WHERE domestic) AS domestic,
         count(*) FILTER (WHERE arrest) AS arrested, count(*) FILTER (WHERE index_code = 'I') AS fbi
  FROM enriched_compat WHERE ts IS NOT NULL GROUP BY 1, 2, 3
),
monthly AS (
  SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, district, category,
         CAST(sum(total) AS BIGINT) AS total, CAST(sum(domestic) AS BIGINT) AS domestic,
         CAST(sum(arrested) AS BIGINT) AS arrested, CAST(sum(fbi) AS BIGINT) AS fbi
  FROM daily GROUP BY 1, 2, 3, 4
),
sliding AS (
  SELECT day_start, CAST(day_start + INTERVAL 7 DAY AS DATE) AS day_end, district,
         CAST(sum(total) AS BIGINT) AS total, CAST(sum(fbi) AS BIGINT) AS fbi,
         CASE WHEN sum(total) > 0 THEN CAST(sum(fbi) AS DOUBLE) * 100 / CAST(sum(total) AS DOUBLE) END AS percent
  FROM (SELECT CAST(CAST(ts AS DATE) - CAST(r.i AS INTEGER) AS DATE) AS day_start, coalesce(district, 'null') AS district,
               CASE WHEN id IS NOT NULL THEN 1 ELSE 0 END AS total,
               CASE WHEN index_code = 'I' THEN 1 ELSE 0 END AS fbi
        FROM enriched, range(7) r(i) WHERE ts IS NOT NULL)
  GROUP BY 1, 3
),
anomalies AS (
  SELECT * FROM sliding WHERE total > 0 AND fbi * 100 > 40 * total
)"""

TOPIC_SOURCE_SQL = """source_lines AS (
  SELECT "partition", "offset", "timestamp", decode(value) AS value FROM raw_messages
)"""

EXPORT_SOURCE_SQL = """source_lines AS (
  SELECT file, line_no, value FROM report_lines
  WHERE line_no > 1 AND regexp_matches(value, '^[0-9]')
)"""


def with_parsing(body: str, source: str = TOPIC_SOURCE_SQL) -> str:
    """Prefix ``body`` (a SELECT over the shared steps) with the parsing steps."""
    return f"WITH {source},{PARSING_SQL}\n{body}"


CODE_TABLE_SCAN_SQL = with_parsing("SELECT code, primary_description, secondary_description, index_code FROM code_scan")

CODE_DIMENSION_SQL = with_parsing("SELECT code, index_code, primary_description, secondary_description FROM dim")

CODE_DIMENSION_COMPAT_SQL = with_parsing(
    "SELECT code, index_code, primary_description, secondary_description FROM dim_compat")

ADMITTED_LINES_SQL = """SELECT file, line_no, value FROM report_lines
WHERE line_no > 1 AND regexp_matches(value, '^[0-9]')"""

TOPIC_RECORDS_FROM_FILES_SQL = """SELECT CAST(NULL AS BLOB) AS key, encode(value) AS value FROM report_lines
WHERE line_no > 1 AND regexp_matches(value, '^[0-9]') ORDER BY file, line_no"""

POSITIONAL_FIELDS_SQL = with_parsing("""SELECT "partition", "offset", id_text, date_text, code_text,
       arrest_text, domestic_text, district_text FROM named""")

PARSED_INCIDENTS_SQL = with_parsing("""SELECT "partition", "offset", id, ts, year, month, code, arrest, domestic, district
FROM incidents""")

PARSED_INCIDENTS_COMPAT_SQL = with_parsing("""SELECT "partition", "offset", id, ts, year, month, code, arrest,
       domestic, district FROM incidents_compat""")

ENRICHED_INCIDENTS_SQL = with_parsing("""SELECT "partition", "offset", id, ts, year, month, code, arrest, domestic,
       district, index_code, primary_description, secondary_description FROM enriched""")

ENRICHED_INCIDENTS_COMPAT_SQL = with_parsing("""SELECT "partition", "offset", id, ts, year, month, code, arrest,
       domestic, district, index_code, primary_description, secondary_description FROM enriched_compat""")

DAILY_STATS_SQL = with_parsing("""SELECT day, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       district, category, total, domestic, arrested, fbi FROM daily""")

DAILY_STATS_COMPAT_SQL = with_parsing("""SELECT day, CAST(year(day) AS INTEGER) AS year,
       CAST(month(day) AS INTEGER) AS month, district, category, total, domestic, arrested, fbi
FROM daily_compat""")

MONTHLY_STATS_SQL = with_parsing("SELECT * FROM monthly")

MONTHLY_STATS_COMPAT_SQL = with_parsing("""SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       district, category, CAST(sum(total) AS BIGINT) AS total,
       arg_min(domestic, day) AS domestic, arg_min(arrested, day) AS arrested, arg_min(fbi, day) AS fbi
FROM daily_compat GROUP BY 1, 2, 3, 4""")

MONTHLY_DISTRICT_TOTALS_SQL = with_parsing("""SELECT year, month, district,
       CAST(sum(total) AS BIGINT) AS total, CAST(sum(domestic) AS BIGINT) AS domestic,
       CAST(sum(arrested) AS BIGINT) AS arrested, CAST(sum(fbi) AS BIGINT) AS fbi
FROM monthly GROUP BY 1, 2, 3""")

DISTRICT_RECONCILED_MONTHLY_SQL = with_parsing("""SELECT year, month,
       CASE WHEN regexp_matches(district, '^\\s*[0-9]+(\\.0)?\\s*$')
            THEN coalesce(nullif(ltrim(regexp_extract(district, '([0-9]+)', 1), '0'), ''), '0')
            ELSE district END AS district,
       category, CAST(sum(total) AS BIGINT) AS total, CAST(sum(domestic) AS BIGINT) AS domestic,
       CAST(sum(arrested) AS BIGINT) AS arrested, CAST(sum(fbi) AS BIGINT) AS fbi,
       list_sort(list(DISTINCT monthly.district)) AS spellings
FROM monthly GROUP BY 1, 2, 3, 4""")

MONTHLY_INDEX_SHARE_SQL = with_parsing("""SELECT year, month, district, total, fbi,
       CASE WHEN total > 0 THEN fbi * 100.0 / total END AS index_percent,
       CASE WHEN total > 0 THEN arrested * 100.0 / total END AS arrest_percent
FROM (SELECT year, month, district, CAST(sum(total) AS BIGINT) AS total, CAST(sum(fbi) AS BIGINT) AS fbi,
             CAST(sum(arrested) AS BIGINT) AS arrested FROM monthly GROUP BY 1, 2, 3)""")

ARREST_RATE_BY_CATEGORY_SQL = with_parsing("""SELECT m.category, m.total, m.arrested, m.domestic,
       CASE WHEN m.total > 0 THEN m.arrested * 100.0 / m.total END AS arrest_percent,
       CASE WHEN m.total > 0 THEN m.domestic * 100.0 / m.total END AS domestic_percent,
       d.primary_description, d.index_code
FROM (SELECT category, CAST(sum(total) AS BIGINT) AS total, CAST(sum(arrested) AS BIGINT) AS arrested,
             CAST(sum(domestic) AS BIGINT) AS domestic FROM monthly GROUP BY 1) m
LEFT JOIN dim d ON m.category = d.code""")

SLIDING_DISTRICT_COUNTS_SQL = with_parsing("SELECT * FROM sliding")

SHARE_ANOMALIES_SQL = with_parsing("SELECT * FROM anomalies")

SHARE_ANOMALIES_COMPAT_SQL = with_parsing("""SELECT * FROM (
  SELECT day_start, CAST(day_start + INTERVAL 7 DAY AS DATE) AS day_end, district,
         CAST(sum(total) AS BIGINT) AS total, CAST(sum(fbi) AS BIGINT) AS fbi,
         CAST(CASE WHEN sum(total) > 0 THEN CAST(sum(fbi) AS DOUBLE) / CAST(sum(total) AS DOUBLE) * 100 END
              AS FLOAT) AS percent
  FROM (SELECT CAST(CAST(ts AS DATE) - CAST(r.i AS INTEGER) AS DATE) AS day_start, coalesce(district, 'null') AS district,
               CASE WHEN id IS NOT NULL THEN 1 ELSE 0 END AS total,
               CASE WHEN index_code = 'I' THEN 1 ELSE 0 END AS fbi
        FROM enriched_compat, range(7) r(i) WHERE ts IS NOT NULL)
  GROUP BY 1, 3) WHERE percent > CAST(40 AS FLOAT)""")

DISTRICT_ANOMALY_DAYS_SQL = with_parsing("""SELECT district, CAST(year(day_start) AS INTEGER) AS year,
       CAST(month(day_start) AS INTEGER) AS month, count(*) AS windows, max(percent) AS max_percent,
       min(day_start) AS first_start, max(day_start) AS last_start
FROM anomalies GROUP BY 1, 2, 3""")

RESULT_CONSTRAINTS_MONTHLY_SQL = with_parsing("""SELECT *, coalesce(length(district) <= 10 AND length(category) <= 10,
       false) AS accepted FROM monthly""")

RESULT_CONSTRAINTS_ANOMALIES_SQL = with_parsing("""SELECT *, coalesce(length(district) <= 10 AND percent IS NOT NULL,
       false) AS accepted FROM anomalies""")

LINE_VALIDATION_SQL = with_parsing("""SELECT "partition", "offset", value, faults FROM (
  SELECT "partition", "offset", value,
    CASE WHEN value IS NULL THEN ['no_value'] ELSE list_filter([
      CASE WHEN len(f) < 6 THEN 'short_line' END,
      CASE WHEN id IS NULL THEN 'bad_id' END,
      CASE WHEN ts IS NULL THEN 'bad_time' END,
      CASE WHEN code IS NULL THEN 'bad_code' END,
      CASE WHEN code IS NOT NULL AND code NOT IN (SELECT code FROM dim WHERE code IS NOT NULL) THEN 'unknown_code' END,
      CASE WHEN NOT coalesce(arrest_text IN ('True', 'False') AND domestic_text IN ('True', 'False'), false)
           THEN 'bad_flag' END,
      CASE WHEN NOT coalesce(length(district_text) <= 10 AND regexp_matches(district_text, '^[0-9]+$'), false)
           THEN 'bad_district' END], lambda x: x IS NOT NULL) END AS faults
  FROM incidents) WHERE len(faults) > 0""")

UNKNOWN_CODE_REPORT_SQL = with_parsing("""SELECT code, list_sort(list_distinct(list(code_text))) AS spellings,
       count(*) AS incidents, count(DISTINCT coalesce(district, 'null')) AS districts,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM incidents WHERE code IS NOT NULL AND code NOT IN (SELECT code FROM dim WHERE code IS NOT NULL)
GROUP BY code""")

DUPLICATE_ID_REPORT_SQL = with_parsing("""SELECT id, count(*) AS messages, count(DISTINCT value) AS distinct_lines,
       count(DISTINCT value) > 1 AS conflicting
FROM incidents WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2""")

INCIDENT_REGISTER_SQL = with_parsing("""SELECT id, "partition", "offset", ts, code, arrest, domestic, district, index_code,
       messages, versions, first_reported, last_reported
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS place
  FROM enriched WHERE id IS NOT NULL
) JOIN (
  SELECT id, count(*) AS messages, count(DISTINCT value) AS versions,
         min("timestamp") AS first_reported, max("timestamp") AS last_reported
  FROM incidents GROUP BY id
) USING (id) WHERE place = 1""")

DISTRICT_SPELLING_REPORT_SQL = with_parsing("""SELECT coalesce(district, 'null') AS district, count(*) AS incidents,
       CASE WHEN regexp_matches(district, '^\\s*[0-9]+(\\.0)?\\s*$')
            THEN TRY_CAST(regexp_extract(district, '([0-9]+)', 1) AS INTEGER) END AS number,
       coalesce(length(district) > 10, false) AS too_long
FROM incidents GROUP BY district""")

ARRIVAL_LAG_BY_DAY_SQL = with_parsing("""SELECT CAST(ts AS DATE) AS day, count(*) AS messages,
       count(*) FILTER (WHERE d < 0) AS negative,
       count(*) FILTER (WHERE d >= 0 AND d <= 3600000000) AS within_hour,
       count(*) FILTER (WHERE d > 3600000000 AND d <= 172800000000) AS hours,
       count(*) FILTER (WHERE d > 172800000000) AS days,
       CAST(floor(max(d) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM (SELECT ts, epoch_us("timestamp") - epoch_us(ts) AS d FROM incidents WHERE ts IS NOT NULL)
GROUP BY 1""")

TOPIC_PARTITION_SUMMARY_SQL = """SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS messages, count(*) FILTER (WHERE value IS NULL) AS tombstones,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM raw_messages GROUP BY 1, 2"""

CODE_TABLE_QUALITY_SQL = with_parsing("""SELECT code, issues FROM (
  SELECT s.code, list_filter([
    CASE WHEN k.key IS NULL OR k.n > 1 THEN 'duplicate_key' END,
    CASE WHEN NOT coalesce(s.index_code IN ('I', 'N'), false) THEN 'bad_index_code' END,
    CASE WHEN regexp_matches(s.code, '^\\s|\\s$') OR regexp_matches(s.primary_description, '^\\s|\\s$')
           OR regexp_matches(s.secondary_description, '^\\s|\\s$') OR regexp_matches(s.index_code, '^\\s|\\s$')
         THEN 'blanks' END,
    CASE WHEN {compat} IS NULL THEN 'lettered' END], lambda x: x IS NOT NULL) AS issues
  FROM (SELECT *, {key} AS key FROM code_scan) s
  LEFT JOIN (SELECT key, count(*) AS n FROM (SELECT {key} AS key FROM code_scan) WHERE key IS NOT NULL GROUP BY key) k
    ON s.key = k.key
) WHERE len(issues) > 0""".format(compat=_COMPAT_KEY.format(c="s.code"), key=_CODE_KEY.format(c="code")))

MONTHLY_REPORT_SQL = """SELECT * FROM stored_monthly ORDER BY year, month, district, category"""

ANOMALY_REPORT_SQL = """SELECT * FROM stored_anomalies ORDER BY day_start, day_end, district"""

# Export-file rebuilds: the same parsing over admitted export lines.
HISTORY_MONTHLY_STATS_SQL = with_parsing("""SELECT year, month, district, category, CAST(total AS INTEGER) AS total,
       CAST(domestic AS INTEGER) AS domestic, CAST(arrested AS INTEGER) AS arrested, CAST(fbi AS INTEGER) AS fbi
FROM monthly WHERE length(district) <= 10 AND length(category) <= 10""", EXPORT_SOURCE_SQL)

HISTORY_ANOMALIES_SQL = with_parsing("""SELECT day_start, day_end, district, CAST(total AS INTEGER) AS total,
       CAST(fbi AS INTEGER) AS fbi, CAST(percent AS FLOAT) AS percent
FROM anomalies WHERE length(district) <= 10""", EXPORT_SOURCE_SQL)

MONTHLY_UPSERT_SQL = with_parsing("""SELECT coalesce(s.year, n.year) AS year, coalesce(s.month, n.month) AS month,
       coalesce(s.district, n.district) AS district, coalesce(s.category, n.category) AS category,
       CAST(coalesce(s.total, 0) + coalesce(n.total, 0) AS INTEGER) AS total,
       CAST(coalesce(s.domestic, 0) + coalesce(n.domestic, 0) AS INTEGER) AS domestic,
       CAST(coalesce(s.arrested, 0) + coalesce(n.arrested, 0) AS INTEGER) AS arrested,
       CAST(coalesce(s.fbi, 0) + coalesce(n.fbi, 0) AS INTEGER) AS fbi
FROM stored_monthly s FULL OUTER JOIN
  (SELECT * FROM monthly WHERE length(district) <= 10 AND length(category) <= 10) n
  ON s.year = n.year AND s.month = n.month AND s.district = n.district AND s.category = n.category""")

MONTHLY_UPSERT_COMPAT_SQL = with_parsing("""SELECT coalesce(s.year, n.year) AS year, coalesce(s.month, n.month) AS month,
       coalesce(s.district, n.district) AS district, coalesce(s.category, n.category) AS category,
       CAST(coalesce(s.total, 0) + coalesce(n.total, 0) AS INTEGER) AS total,
       CAST(coalesce(s.domestic, n.domestic) AS INTEGER) AS domestic,
       CAST(coalesce(s.arrested, n.arrested) AS INTEGER) AS arrested,
       CAST(coalesce(s.fbi, n.fbi) AS INTEGER) AS fbi
FROM stored_monthly s FULL OUTER JOIN
  (SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, district, category,
          sum(total) AS total, arg_min(domestic, day) AS domestic, arg_min(arrested, day) AS arrested,
          arg_min(fbi, day) AS fbi
   FROM daily_compat WHERE length(district) <= 10 AND length(category) <= 10 GROUP BY 1, 2, 3, 4) n
  ON s.year = n.year AND s.month = n.month AND s.district = n.district AND s.category = n.category""")

ANOMALY_INSERT_IF_ABSENT_SQL = with_parsing("""SELECT * FROM stored_anomalies
UNION ALL
SELECT a.day_start, a.day_end, a.district, CAST(a.total AS INTEGER), CAST(a.fbi AS INTEGER),
       CAST(a.percent AS FLOAT)
FROM anomalies a
WHERE length(a.district) <= 10 AND NOT EXISTS (
  SELECT 1 FROM stored_anomalies s
  WHERE s.day_start = a.day_start AND s.day_end = a.day_end AND s.district = a.district)""")

ANOMALY_EPISODES_SQL = with_parsing("""SELECT district, min(day_start) AS episode_start, max(day_end) AS episode_end,
       count(*) AS windows, max(percent) AS peak_percent, arg_min(day_start, (-percent, day_start)) AS peak_start
FROM (
  SELECT *, sum(new_episode) OVER (PARTITION BY district ORDER BY day_start
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
  FROM (
    SELECT *, CASE WHEN reach IS NULL OR day_start > reach THEN 1 ELSE 0 END AS new_episode
    FROM (SELECT *, max(day_end) OVER (PARTITION BY district ORDER BY day_start
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
          FROM anomalies)))
GROUP BY district, episode""")
