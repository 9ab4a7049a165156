SELECT year, plan_id, count(*) AS n_counties,
       min(premium) AS min_premium, median(premium) AS median_premium, max(premium) AS max_premium,
       first(fips ORDER BY premium, fips) AS cheapest_fips,
       first(fips ORDER BY premium DESC, fips) AS dearest_fips
FROM (
  SELECT year, fips, plan_id, arg_max(premium, (requested_at, search_id)) AS premium
  FROM listings JOIN slots USING (search_id) WHERE premium > 0 AND fips IS NOT NULL GROUP BY ALL
) GROUP BY ALL
