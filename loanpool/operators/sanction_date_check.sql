-- Sanction dates in the future, before 2010 or missing.
SELECT count(*) FILTER (WHERE sanction_date > {as_of}) AS future_count,
  count(*) FILTER (WHERE sanction_date < DATE '2010-01-01') AS old_count,
  count(*) FILTER (WHERE sanction_date IS NULL) AS null_count,
  count(*) FILTER (WHERE sanction_date > {as_of} OR sanction_date < DATE '2010-01-01') = 0 AS passes
FROM loans
