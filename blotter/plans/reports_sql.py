"""DuckDB statements of what the reports in ``batch.py`` on parameters, causes, codes and years return."""

from __future__ import annotations

from blotter.plans.batch_sql import LINE_VALIDATION_SQL, PARSING_SQL, TOPIC_SOURCE_SQL, with_parsing

ALERT_PARAMETER_SWEEP_SQL = with_parsing("""SELECT d.days, p.percent,
       count(w.district) AS windows, count(w.district) FILTER (WHERE found) AS anomalies,
       count(DISTINCT w.district) FILTER (WHERE found) AS districts,
       count(w.district) FILTER (WHERE found AND NOT EXISTS (
         SELECT 1 FROM all_windows e WHERE e.days = d.days AND e.district = w.district AND e.day_start = w.day_start - 1
         AND e.total > 0 AND e.fbi * 100 > p.percent * e.total)) AS alerts
FROM lengths d CROSS JOIN (SELECT CAST(range AS INTEGER) AS percent FROM range(10, 100, 10)) p
LEFT JOIN LATERAL (SELECT *, total > 0 AND fbi * 100 > p.percent * total AS found FROM all_windows a WHERE a.days = d.days) w ON true
GROUP BY 1, 2""").replace("\nSELECT d.days", """, lengths AS (SELECT unnest([1, 3, 7, 14, 28]) AS days),
all_windows AS (
  SELECT days, day - CAST(r.i AS INTEGER) AS day_start, district, sum(total) AS total, sum(fbi) AS fbi
  FROM daily, lengths, range(28) r(i) WHERE r.i < days GROUP BY 1, 2, 3
)
SELECT d.days""")

ANOMALY_OFFENCE_BREAKDOWN_SQL = with_parsing("""SELECT a.day_start, a.district, e.code AS category,
       min(e.primary_description) AS primary_description, count(*) FILTER (WHERE CAST(e.ts AS DATE) >= a.day_start) AS fbi,
       count(*) FILTER (WHERE CAST(e.ts AS DATE) >= a.day_start) * 100.0 / a.fbi AS share_percent,
       count(*) FILTER (WHERE CAST(e.ts AS DATE) < a.day_start) AS previous_fbi
FROM anomalies a JOIN enriched e ON coalesce(e.district, 'null') = a.district AND e.index_code = 'I'
  AND CAST(e.ts AS DATE) >= a.day_start - 7 AND CAST(e.ts AS DATE) < a.day_end
GROUP BY a.day_start, a.district, e.code, a.fbi HAVING count(*) FILTER (WHERE CAST(e.ts AS DATE) >= a.day_start) > 0""")

_LATER = PARSING_SQL[:PARSING_SQL.index("dim_compat AS")].replace("code_scan", "later_scan").replace(
    "offence_code_lines", "later_code_lines").replace("dim AS", "later AS").rstrip().rstrip(",")

CODE_DRIFT_REPORT_SQL = f"""WITH {TOPIC_SOURCE_SQL},{PARSING_SQL},{_LATER},
counted AS (SELECT code, count(*) AS n FROM incidents GROUP BY code)
SELECT coalesce(o.code, n.code) AS code, o.index_code AS old_index_code, n.index_code AS new_index_code,
       o.primary_description AS old_primary_description, n.primary_description AS new_primary_description,
       o.secondary_description AS old_secondary_description, n.secondary_description AS new_secondary_description,
       coalesce(c.n, 0) AS incidents,
       CASE WHEN coalesce(o.index_code = 'I', false) <> coalesce(n.index_code = 'I', false) THEN coalesce(c.n, 0) ELSE 0 END AS reclassified
FROM dim o FULL JOIN later n ON o.code = n.code LEFT JOIN counted c ON c.code = coalesce(o.code, n.code)
WHERE coalesce(o.code, n.code) IS NOT NULL AND (o.index_code IS DISTINCT FROM n.index_code
  OR o.primary_description IS DISTINCT FROM n.primary_description OR o.secondary_description IS DISTINCT FROM n.secondary_description)"""

YEAR_OVER_YEAR_REPORT_SQL = with_parsing("""SELECT year, month, district, category, total, previous_total, year_total, previous_year_total,
       CASE WHEN previous_year_total > 0 THEN (year_total - previous_year_total) * 100.0 / previous_year_total END AS change_percent
FROM (SELECT r.year, r.month, m.district, m.category,
             CAST(coalesce(sum(m.total) FILTER (WHERE m.year = r.year AND m.month = r.month), 0) AS BIGINT) AS total,
             CAST(coalesce(sum(m.total) FILTER (WHERE m.year < r.year AND m.month = r.month), 0) AS BIGINT) AS previous_total,
             CAST(coalesce(sum(m.total) FILTER (WHERE m.year = r.year), 0) AS BIGINT) AS year_total,
             CAST(coalesce(sum(m.total) FILTER (WHERE m.year < r.year), 0) AS BIGINT) AS previous_year_total
      FROM (SELECT DISTINCT year, month FROM monthly) r JOIN monthly m ON m.month <= r.month AND m.year IN (r.year, r.year - 1)
      GROUP BY 1, 2, 3, 4)""")

BASELINE_ANOMALIES_SQL = with_parsing("""SELECT day_start, day_start + 7 AS day_end, district, total, fbi, base_total, base_fbi,
       (fbi / total - base_fbi / base_total) / sqrt(q * (1 - q) * (1 / total + 1 / base_total)) AS score
FROM (SELECT *, (fbi + base_fbi) / (total + base_total) AS q FROM (
  SELECT w.day_start, w.district, count(*) FILTER (WHERE c.day >= w.day_start) AS total,
         count(*) FILTER (WHERE c.day >= w.day_start AND c.index_code = 'I') AS fbi,
         count(*) FILTER (WHERE c.day < w.day_start) AS base_total,
         count(*) FILTER (WHERE c.day < w.day_start AND c.index_code = 'I') AS base_fbi
  FROM (SELECT DISTINCT day_start, district FROM sliding) w
  JOIN (SELECT CAST(ts AS DATE) AS day, coalesce(district, 'null') AS district, index_code FROM enriched WHERE ts IS NOT NULL AND id IS NOT NULL) c
    ON c.district = w.district AND c.day >= w.day_start - 56 AND c.day < w.day_start + 7
  GROUP BY 1, 2))
WHERE total > 0 AND base_total > 0 AND fbi * base_total > base_fbi * total
  AND CAST(fbi * base_total - base_fbi * total AS HUGEINT) * (fbi * base_total - base_fbi * total) * (total + base_total)
      > CAST(9 * (fbi + base_fbi) * (total + base_total - fbi - base_fbi) AS HUGEINT) * total * base_total""")

NEAR_REPEAT_INCIDENTS_SQL = with_parsing("""SELECT b.id, b.ts, b.code, b.district, count(*) AS earlier, arg_max(a.id, (a.ts, a.id)) AS previous_id
FROM located b JOIN located a ON a.code = b.code AND a.ts < b.ts AND a.ts >= b.ts - INTERVAL 14 DAY
  AND abs(a.latitude - b.latitude) <= 0.004 AND abs(a.longitude - b.longitude) <= 0.004
GROUP BY 1, 2, 3, 4""").replace("\nSELECT b.id", """, latest AS (
  SELECT *, string_split(regexp_replace(value, '"[^"]*("|$)', '"', 'g'), ',') AS parts FROM enriched WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
),
located AS (
  SELECT id, ts, code, district, CAST(parts[13] AS DECIMAL(13, 10)) AS latitude, CAST(parts[14] AS DECIMAL(13, 10)) AS longitude
  FROM latest WHERE ts IS NOT NULL AND code IS NOT NULL AND regexp_matches(parts[13], '^-?[0-9]{1,2}(\\.[0-9]{1,10})?$')
    AND regexp_matches(parts[14], '^-?[0-9]{1,3}(\\.[0-9]{1,10})?$')
)
SELECT b.id""")

QUARANTINE_REPAIR_SQL = with_parsing("""SELECT "partition", "offset", id, CASE WHEN 'bad_time' IN repaired THEN us_time ELSE ts END AS ts,
       CASE WHEN 'unknown_code' IN repaired THEN upper_code ELSE code END AS code,
       CASE WHEN 'bad_flag' IN repaired THEN lower(arrest_text) IN ('true', '1') ELSE arrest END AS arrest,
       CASE WHEN 'bad_flag' IN repaired THEN lower(domestic_text) IN ('true', '1') ELSE domestic END AS domestic,
       CASE WHEN 'bad_district' IN repaired THEN number ELSE district END AS district,
       CASE WHEN 'unknown_code' IN repaired THEN (SELECT min(d.index_code) FROM dim d WHERE d.code = upper_code) ELSE index_code END AS index_code,
       repaired, list_filter(found, lambda x: NOT list_contains(repaired, x)) AS faults
FROM (SELECT *, list_filter(found, lambda x: (x = 'bad_time' AND us_time IS NOT NULL)
             OR (x = 'unknown_code' AND upper_known)
             OR (x = 'bad_flag' AND lower(arrest_text) IN ('true', 'false', '1', '0') AND lower(domestic_text) IN ('true', 'false', '1', '0'))
             OR (x = 'bad_district' AND length(number) BETWEEN 1 AND 10)) AS repaired
      FROM faulty)""").replace("\nSELECT", f""", faults AS ({LINE_VALIDATION_SQL[LINE_VALIDATION_SQL.index('SELECT "partition", "offset", value, faults'):]}),
faulty AS (
  SELECT e.*, f.faults AS found, upper(e.code) AS upper_code, upper(e.code) IN (SELECT code FROM dim WHERE code IS NOT NULL) AS upper_known,
         CASE WHEN regexp_matches(date_text, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} (0[1-9]|1[0-2]):[0-9]{{2}}:[0-9]{{2}} (AM|PM)$')
              THEN try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p') END AS us_time,
         CASE WHEN regexp_matches(district, '^\\s*[0-9]+(\\.0)?\\s*$')
              THEN coalesce(nullif(ltrim(regexp_extract(district, '([0-9]+)', 1), '0'), ''), '0') END AS number
  FROM faults f JOIN enriched e ON e."partition" = f."partition" AND e."offset" = f."offset"
)
SELECT""", 1)
