-- Co-borrower names split on single spaces into first, middle and last name.
WITH t AS (
  SELECT entity, sz_application_no, i_applicant_id, person_name,
    string_split(coalesce(person_name, ''), ' ') AS tok
  FROM applicants WHERE sz_appl_type_code = 'COBORROWER')
SELECT entity, sz_application_no, i_applicant_id,
  CASE WHEN person_name IS NULL THEN '' ELSE tok[1] END AS first_name,
  CASE WHEN person_name IS NOT NULL AND len(tok) - 1 >= 2 THEN tok[2] ELSE '' END AS middle_name,
  CASE WHEN person_name IS NOT NULL AND len(tok) - 1 >= 1 THEN tok[len(tok)] ELSE '' END AS last_name
FROM t
