SELECT year, plan_id, len(design) AS n_terms,
       min(plan_id) OVER alike AS group_plan_id, count(*) OVER alike AS group_size
FROM (
  SELECT year, plan_id,
         list_sort(list(DISTINCT (benefit_type, network_tier, covered, copay, coinsurance_rate))) AS design
  FROM latest_benefits GROUP BY ALL
) WINDOW alike AS (PARTITION BY year, design)
