-- Small-business product flag and pre-approved/RCF product tag.
SELECT l.entity, l.sz_loan_account_no,
  CAST(CASE WHEN upper(coalesce(l.sz_product_desc, '')) LIKE '%SME%'
    AND upper(coalesce(l.sz_product_desc, '')) NOT IN ('PRE-APPROVED LOAN', 'SAATHI PREAPPROVED TOPUP',
      'EMERGENCY CREDIT LINE GUARANTEE SCHEME', 'EMERGENCY CREDIT LINE GUARANTEE SCHEME 2',
      'RETAILS CONSTRUCTION FINANCE', 'HE – ASSIGNMENT', 'RCF FUNDING', 'SAMRIDDHI LOANS')
    AND upper(coalesce(l.sz_product_desc, '')) NOT LIKE '%MICROLAP%'
    AND upper(coalesce(l.sz_product_desc, '')) NOT LIKE '%MICRO LAP%'
    AND upper(coalesce(l.sz_portfolio_desc, '')) NOT LIKE '%EQUITY%'
    AND upper(coalesce(a.portfolio_description, '')) NOT LIKE '%EQUITY%' THEN 1 ELSE 0 END AS INTEGER) AS msme_flag,
  CASE WHEN l.sz_product_desc IN ('Samriddhi Loans', 'Pre-Approved Loan', 'Saathi preapproved topup',
    'Emergency Credit Line Guarantee Scheme', 'Emergency Credit Line Guarantee Scheme 2',
    'RETAILS CONSTRUCTION FINANCE', 'HE – Assignment', 'RCF FUNDING') THEN 'PA_RCF' ELSE 'Other' END AS product_tag
FROM loans l LEFT JOIN applications a ON a.entity = l.entity AND a.sz_application_no = l.sz_application_no
