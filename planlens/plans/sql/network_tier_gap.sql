SELECT state, year, benefit_type, count(*) AS n_plans, count(outside) AS n_both,
       avg(inside) FILTER (outside IS NOT NULL) AS avg_inside, avg(outside) AS avg_outside
FROM (
  SELECT state, year, benefit_type, plan_id,
         min(charge) FILTER (network_tier = 'In-Network') AS inside,
         min(charge) FILTER (network_tier = 'Out-of-Network') AS outside
  FROM charged_benefits JOIN slots USING (search_id)
  WHERE covered_mental_type IS NOT NULL AND coalesce(coinsurance_rate, 0) < 1 GROUP BY ALL
) WHERE inside IS NOT NULL GROUP BY ALL
