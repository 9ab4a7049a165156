WITH landed AS (
  SELECT 'plans' AS table_name, search_id FROM page_plans WHERE has_string_id AND premium IS NOT NULL
  UNION ALL
  SELECT 'benefits', search_id FROM page_sharings WHERE has_string_id AND premium IS NOT NULL
  UNION ALL
  SELECT 'deductibles', search_id FROM page_deductibles WHERE has_string_id AND premium IS NOT NULL
  UNION ALL
  SELECT 'rejected_plans', search_id FROM page_plans WHERE NOT has_string_id OR premium IS NULL
)
SELECT table_name, year, state, count(*) AS n_rows, count(DISTINCT search_id) AS n_searches
FROM landed JOIN full_searches USING (search_id) JOIN slots USING (search_id)
GROUP BY ALL
