-- The highest-valued asset row per application (unvalued rows last), with the asset count.
WITH r AS (
  SELECT *, count(*) OVER (PARTITION BY entity, sz_application_no) AS asset_count,
    row_number() OVER (PARTITION BY entity, sz_application_no
      ORDER BY (a_i_tot_valuation IS NOT NULL) DESC, a_i_tot_valuation DESC, i_asset_srno ASC NULLS LAST,
               property_type DESC NULLS LAST, property_subtype DESC NULLS LAST, property_occupation DESC NULLS LAST,
               sz_cersai_sec_int_id DESC NULLS LAST, dt_cersai DESC NULLS LAST, sz_postal_code DESC NULLS LAST) AS rn
  FROM assets WHERE sz_application_no IS NOT NULL)
SELECT entity, sz_application_no, a_i_tot_valuation AS top_value, i_asset_srno, property_type, property_subtype,
       property_occupation, sz_cersai_sec_int_id, dt_cersai, sz_postal_code, asset_count
FROM r WHERE rn = 1
