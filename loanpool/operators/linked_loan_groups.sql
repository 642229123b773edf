WITH RECURSIVE l AS (
  SELECT *, entity || ':' || sz_loan_account_no AS id FROM loans
),
named AS (
  SELECT l.id, a.sz_exist_apln_no AS application
  FROM l JOIN applications a ON a.entity = l.entity AND a.sz_application_no = l.sz_application_no
  UNION
  SELECT l.id, p.sz_exist_apln_no
  FROM l JOIN applicants p ON p.entity = l.entity AND p.sz_application_no = l.sz_application_no
  WHERE p.sz_appl_type_code = 'BORROWER'
),
links AS (
  SELECT a.id AS x, b.id AS y FROM l a JOIN l b ON a.sz_customer_no = b.sz_customer_no
  UNION
  SELECT n.id, b.id FROM named n JOIN l b ON b.sz_application_no = n.application
  UNION
  SELECT b.id, n.id FROM named n JOIN l b ON b.sz_application_no = n.application
),
reached(id, other) AS (
  SELECT id, id FROM l
  UNION
  SELECT r.id, k.y FROM reached r JOIN links k ON k.x = r.other
),
grouped AS (SELECT id, min(other) AS group_id FROM reached GROUP BY id)
SELECT l.entity, l.sz_loan_account_no, g.group_id,
       count(*) OVER (PARTITION BY g.group_id) AS group_loans,
       CAST(sum(coalesce(l.principal_outstanding, 0)) OVER (PARTITION BY g.group_id) AS DECIMAL(18,2)) AS group_principal
FROM l JOIN grouped g ON g.id = l.id
