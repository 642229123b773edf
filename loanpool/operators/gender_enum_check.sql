-- Gender code counts against the allowed set.
SELECT upper(trim(c_gender)) AS gender_value, count(*) AS value_count,
  upper(trim(c_gender)) IN ('M', 'F', 'O', 'MALE', 'FEMALE', 'OTHER') AS allowed
FROM applicants WHERE c_gender IS NOT NULL GROUP BY 1
