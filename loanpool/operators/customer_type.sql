-- Customer type and subtype per party.
SELECT entity, sz_application_no, i_applicant_id,
  CASE WHEN person_name IS NOT NULL THEN 'Individual' WHEN sz_org_name IS NOT NULL THEN 'Non-Individual' END AS customer_type,
  CASE WHEN upper(trim(sz_salary_typ)) = 'SAL' THEN 'Salaried'
       WHEN upper(trim(sz_salary_typ)) IN ('SENP', 'SEP') THEN 'Self-Employed'
       ELSE sz_salary_typ END AS customer_subtype
FROM applicants
