-- Filled values per column of the loan table, in table order.
WITH c AS (
  UNPIVOT (SELECT count(COLUMNS(*)) FROM loans) ON COLUMNS(*) INTO NAME column_name VALUE non_null_count),
n AS (SELECT count(*) AS total FROM loans),
p AS (SELECT column_name, ordinal_position FROM information_schema.columns WHERE table_name = 'loans')
SELECT CAST(p.ordinal_position AS INTEGER) AS column_position, c.column_name, c.non_null_count,
  CASE WHEN n.total > 0 THEN round(c.non_null_count * 100.0 / n.total, 1) ELSE 0.0 END AS fill_pct,
  c.non_null_count > 0 AS passes
FROM c JOIN p USING (column_name) CROSS JOIN n
