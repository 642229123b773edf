-- Ever-NPA loan count of each loan's customer, over the whole book.
WITH t AS (SELECT DISTINCT entity, sz_loan_account_no, sz_customer_no, npa_flag FROM status_monthly),
c AS (
  SELECT entity, sz_customer_no,
    CASE WHEN count(*) FILTER (WHERE npa_flag IN ('Y', 'N')) > 0
         THEN count(*) FILTER (WHERE npa_flag = 'Y') END AS cust_npa_count
  FROM t GROUP BY entity, sz_customer_no)
SELECT DISTINCT t.entity, t.sz_loan_account_no, t.sz_customer_no, c.cust_npa_count
FROM t JOIN c ON t.entity = c.entity AND t.sz_customer_no IS NOT DISTINCT FROM c.sz_customer_no
