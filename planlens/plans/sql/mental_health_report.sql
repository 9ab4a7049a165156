WITH offered AS (
  SELECT state, year, count(DISTINCT plan_id) AS n_plans
  FROM page_plans JOIN slots USING (search_id) WHERE has_string_id GROUP BY ALL
), covering AS (
  SELECT state, year, benefit_type, plan_id, min(copay) AS copay, min(coinsurance_rate) AS rate
  FROM (
    SELECT * FROM page_benefits
    UNION ALL BY NAME
    SELECT * FROM page_sharings WHERE network_tier = 'In-Network'
  ) JOIN slots USING (search_id)
  WHERE has_string_id AND covered GROUP BY ALL
), lines AS (
  SELECT *, unnest((SELECT list(benefit_type) FROM mental_types)) AS benefit_type FROM offered
)
SELECT l.state, l.year, l.benefit_type, n_plans, count(plan_id) AS n_covering,
       count(plan_id) / n_plans AS covered_share, avg(copay) AS avg_copay, avg(rate) AS avg_coinsurance
FROM lines l LEFT JOIN covering c
  ON l.state IS NOT DISTINCT FROM c.state AND l.year = c.year AND l.benefit_type = c.benefit_type
GROUP BY l.state, l.year, l.benefit_type, n_plans
