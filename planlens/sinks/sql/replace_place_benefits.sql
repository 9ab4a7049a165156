WITH benefit_rows AS (
  SELECT search_id, plan_id, 'pages' AS origin
  FROM page_sharings SEMI JOIN full_searches USING (search_id)
  UNION ALL
  SELECT search_id, plan_id, 'stored' FROM stored_benefits ANTI JOIN full_searches USING (search_id)
), counted AS (
  SELECT search_id, origin, count(*) AS n_rows, count(DISTINCT plan_id) AS n_plans
  FROM benefit_rows GROUP BY ALL
)
SELECT fips, state, zipcode, year, search_id, origin, n_rows, n_plans
FROM counted JOIN slots USING (search_id)
QUALIFY row_number() OVER (
  PARTITION BY fips, state, zipcode, year ORDER BY requested_at DESC, search_id DESC
) = 1
