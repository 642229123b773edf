-- Moves between delay buckets from one month end to the next, per book.
WITH snapshots AS (
  SELECT DISTINCT entity, sz_loan_account_no AS loan, dt_businessdate AS month_end,
    coalesce(total_principal_outstanding, 0) AS principal,
    CASE WHEN coalesce(i_dpd, 0) <= 0 THEN '0' WHEN i_dpd < 30 THEN '1-29' WHEN i_dpd < 60 THEN '30-59'
         WHEN i_dpd < 90 THEN '60-89' ELSE '90+' END AS bucket
  FROM status_monthly WHERE dt_businessdate <= {cutoff}
),
moves AS (
  SELECT b.entity, b.month_end, a.bucket AS from_bucket, b.bucket AS to_bucket, count(*) AS loans, sum(a.principal) AS principal
  FROM snapshots a JOIN snapshots b ON a.entity = b.entity AND a.loan = b.loan AND b.month_end = last_day(a.month_end + INTERVAL 1 DAY)
  GROUP BY ALL
)
SELECT entity, month_end, from_bucket, to_bucket, loans, CAST(principal AS DECIMAL(18,2)) AS principal,
  loans * 100.0::DOUBLE / sum(loans) OVER (PARTITION BY entity, month_end, from_bucket) AS roll_pct
FROM moves
