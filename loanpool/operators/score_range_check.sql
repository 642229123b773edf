-- Bureau scores held as text: parsed, NULL and out-of-range counts.
WITH v AS (
  SELECT 'applicants.sz_cibil_score' AS column_name, sz_cibil_score AS raw FROM applicants
  UNION ALL SELECT 'applications.cibil_score', cibil_score FROM applications),
p AS (
  SELECT column_name, raw,
    CASE WHEN regexp_full_match(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(regexp_replace(raw, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS s
  FROM v)
SELECT column_name, count(s) AS parsed_count, count(*) FILTER (WHERE raw IS NULL) AS null_count,
  count(*) FILTER (WHERE s < 300 OR s > 900) AS out_of_range_count,
  count(*) FILTER (WHERE s < 300 OR s > 900) = 0 AS passes, min(s) AS min_value, max(s) AS max_value
FROM p GROUP BY column_name
