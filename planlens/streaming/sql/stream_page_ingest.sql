SELECT search_id, page_no,
       count(*) FILTER (target = 'plans') AS n_plans,
       count(*) FILTER (target = 'benefits') AS n_benefit_rows,
       count(*) FILTER (target = 'deductibles') AS n_deductible_rows,
       count(*) FILTER (target = 'errors') AS n_errors
FROM (
  SELECT search_id, page_no, 'plans' AS target FROM page_plans
  UNION ALL SELECT search_id, page_no, 'benefits' FROM page_sharings
  UNION ALL SELECT search_id, page_no, 'deductibles' FROM page_deductibles
  UNION ALL SELECT search_id, page_no, 'errors' FROM answers WHERE error_kind IS NOT NULL
) GROUP BY ALL
