WITH shown AS (
  SELECT year, plan_id, benefit_type, network_tier, search_id, requested_at,
         (covered, copay, coinsurance_rate) AS terms
  FROM stored_benefits JOIN slots USING (search_id)
), by_variant AS (
  SELECT year, plan_id, benefit_type, network_tier,
         count(*) AS n_variants, list(seen ORDER BY seen)[2] AS second_seen
  FROM (SELECT * EXCLUDE (search_id, requested_at), min(requested_at) AS seen FROM shown GROUP BY ALL)
  GROUP BY ALL
), by_search AS (
  SELECT year, plan_id, benefit_type, network_tier, count(*) AS n_searches, max(n) > 1 AS within_search
  FROM (SELECT * EXCLUDE (terms), count(DISTINCT terms) AS n FROM shown GROUP BY ALL)
  GROUP BY ALL
)
SELECT year, plan_id, benefit_type, network_tier, n_variants, n_searches, within_search, second_seen
FROM by_variant JOIN by_search USING (year, plan_id, benefit_type, network_tier)
WHERE n_variants > 1
