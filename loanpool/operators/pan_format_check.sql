-- Tax-id format check of both id columns, with up to three invalid samples.
WITH v AS (
  SELECT 'sz_id2' AS column_name, regexp_replace(sz_id2, '^\s+|\s+$', '', 'g') AS v FROM applicants WHERE sz_id2 IS NOT NULL
  UNION ALL
  SELECT 'sz_panno', regexp_replace(sz_panno, '^\s+|\s+$', '', 'g') FROM applicants WHERE sz_panno IS NOT NULL),
b AS (SELECT *, NOT regexp_full_match(v, '[A-Z]{5}[0-9]{4}[A-Z]') AS bad FROM v)
SELECT column_name, count(*) AS checked_count, count(*) FILTER (WHERE bad) AS invalid_count,
  count(*) FILTER (WHERE bad) = 0 AS passes,
  coalesce(list_slice(list(v ORDER BY v) FILTER (WHERE bad), 1, 3), []) AS samples
FROM b GROUP BY column_name
