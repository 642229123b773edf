-- Collateral totals, kinds and per-attribute top values per application.
WITH a AS (
  SELECT entity, sz_application_no, property_type, property_subtype, property_occupation, sz_postal_code,
         sz_cersai_sec_int_id, dt_cersai,
         coalesce(a_i_tot_valuation, 0) AS v,
         lower(coalesce(property_type, '')) AS t
  FROM assets WHERE sz_application_no IS NOT NULL),
g AS (
  SELECT entity, sz_application_no,
    CAST(sum(v) AS DECIMAL(18,2)) AS total_property_value,
    CAST(sum(CASE WHEN t LIKE '%residential%' THEN v ELSE 0 END) AS DECIMAL(18,2)) AS residential_property_value,
    count(*) FILTER (WHERE t LIKE '%plot%' OR t LIKE '%land%') AS plot_count,
    count(*) FILTER (WHERE t LIKE '%industrial%' OR t LIKE '%shed%') AS industrial_shed_count,
    count(*) FILTER (WHERE t LIKE '%commercial%') AS commercial_property_cnt,
    arg_max(property_type, (v, property_type)) FILTER (WHERE property_type IS NOT NULL) AS property_type,
    arg_max(property_subtype, (v, property_subtype)) FILTER (WHERE property_subtype IS NOT NULL) AS property_subtype,
    arg_max(property_occupation, (v, property_occupation)) FILTER (WHERE property_occupation IS NOT NULL) AS property_occupation,
    arg_max(sz_postal_code, (v, sz_postal_code)) FILTER (WHERE sz_postal_code IS NOT NULL) AS sz_postal_code,
    arg_max(sz_cersai_sec_int_id, (v, sz_cersai_sec_int_id)) FILTER (WHERE sz_cersai_sec_int_id IS NOT NULL) AS sz_cersai_sec_int_id,
    arg_max(dt_cersai, (v, dt_cersai)) FILTER (WHERE dt_cersai IS NOT NULL) AS dt_cersai
  FROM a GROUP BY entity, sz_application_no)
SELECT entity, sz_application_no, total_property_value, residential_property_value,
  CASE WHEN total_property_value = 0 THEN 0.0
       ELSE CAST(residential_property_value AS DOUBLE) * 100.0 / CAST(total_property_value AS DOUBLE) END AS residential_pct,
  plot_count, industrial_shed_count, commercial_property_cnt, property_type, property_subtype, property_occupation,
  sz_postal_code, sz_cersai_sec_int_id, dt_cersai
FROM g
