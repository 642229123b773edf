-- Screening bureau score per party: all-digit score of 300 or more, else -1.
WITH s AS (
  SELECT entity, sz_application_no, i_applicant_id,
    regexp_replace(coalesce(sz_cibil_score, ''), '^\s+|\s+$', '', 'g') AS s
  FROM applicants)
SELECT entity, sz_application_no, i_applicant_id,
  CAST(CASE WHEN regexp_full_match(s, '[0-9]+') AND TRY_CAST(s AS INTEGER) >= 300 THEN TRY_CAST(s AS INTEGER)
       ELSE -1 END AS INTEGER) AS cibil_score
FROM s
