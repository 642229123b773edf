-- Employment profile and Udyam presence per party.
SELECT entity, sz_application_no, i_applicant_id,
  CASE WHEN lower(coalesce(income_program, '')) LIKE '%salar%' THEN 'SALARIED'
       WHEN lower(coalesce(income_program, '')) LIKE '%senp%' OR lower(coalesce(income_program, '')) LIKE '%sep%' THEN 'SENP'
       ELSE 'OTHER' END AS profile_type,
  CAST(CASE WHEN trim(coalesce(udyam_aadhar_number, '')) <> '' THEN 1 ELSE 0 END AS INTEGER) AS has_udyam
FROM applicants
