-- Loan numbers mapped exactly to restructuring.
SELECT DISTINCT loan_number FROM restructures WHERE universe_mapping_rest_saha = 'Restructuring'
