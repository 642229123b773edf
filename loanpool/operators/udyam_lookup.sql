SELECT a.entity, a.sz_application_no, a.i_applicant_id, a.udyam_aadhar_number, a.udyam_key, r.udyam_enterprise_type
FROM (SELECT *, trim(replace(upper(udyam_aadhar_number), 'UDYAM-', '')) AS udyam_key FROM applicants WHERE sz_appl_type_code = 'BORROWER') a
LEFT JOIN (SELECT trim(upper(udyamregistrationno)) AS number, max(enterprisetype_1) AS udyam_enterprise_type FROM udyam GROUP BY 1) r
  ON r.number = a.udyam_key AND r.number <> ''
