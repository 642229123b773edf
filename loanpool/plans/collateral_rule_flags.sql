-- Current LTV and the home-equity collateral rules of both buyers.
WITH a AS (
  SELECT entity, sz_application_no, property_type, property_subtype, coalesce(a_i_tot_valuation, 0) AS v,
         lower(coalesce(property_type, '')) AS t
  FROM assets WHERE sz_application_no IS NOT NULL),
c AS (
  SELECT entity, sz_application_no, sum(v) AS total,
    sum(CASE WHEN t LIKE '%residential%' THEN v ELSE 0 END) AS res,
    count(*) FILTER (WHERE t LIKE '%plot%' OR t LIKE '%land%') AS plots,
    count(*) FILTER (WHERE t LIKE '%industrial%' OR t LIKE '%shed%') AS sheds,
    arg_max(property_type, (v, property_type)) FILTER (WHERE property_type IS NOT NULL) AS ptype,
    arg_max(property_subtype, (v, property_subtype)) FILTER (WHERE property_subtype IS NOT NULL) AS psub
  FROM a GROUP BY entity, sz_application_no),
j AS (
  SELECT l.entity, l.sz_loan_account_no, l.principal_outstanding, c.*, ap.ltv_wo_insurance,
    CASE WHEN coalesce(c.total, 0) = 0 THEN 0.0 ELSE CAST(c.res AS DOUBLE) * 100.0 / CAST(c.total AS DOUBLE) END AS pct,
    lower(coalesce(c.ptype, '')) AS lt, lower(coalesce(c.psub, '')) AS ls
  FROM loans l
  LEFT JOIN c ON c.entity = l.entity AND c.sz_application_no = l.sz_application_no
  LEFT JOIN applications ap ON ap.entity = l.entity AND ap.sz_application_no = l.sz_application_no)
SELECT entity, sz_loan_account_no,
  CASE WHEN coalesce(total, 0) <> 0 THEN CAST(coalesce(principal_outstanding, 0) AS DOUBLE) * 100.0 / CAST(total AS DOUBLE) END
    AS calculated_ltv,
  coalesce(plots, 0) = 0 AND coalesce(sheds, 0) = 0 AND upper(coalesce(ptype, '')) NOT LIKE '%VACANT%'
    AND upper(coalesce(psub, '')) NOT LIKE '%VACANT%' AND pct >= 80 AS bajaj_property_ok,
  coalesce(total, 0) > 0 AND coalesce(ltv_wo_insurance, 999) <= 70 AS abfl_ltv_ok,
  (starts_with(lt, 'residential') OR starts_with(lt, 'commercial') OR starts_with(lt, 'mix')
   OR starts_with(ls, 'residential') OR starts_with(ls, 'commercial') OR starts_with(ls, 'mix'))
  AND NOT regexp_matches(lt, 'industrial|plot|vacant') AND NOT regexp_matches(ls, 'industrial|plot|vacant')
    AS abfl_property_ok
FROM j
