SELECT fips, year, count(*) AS n_plans, count(*) FILTER (len(types) = 4) AS n_full,
       len(list_distinct(flatten(list(types))))::INT AS n_types,
       min(premium) FILTER (len(types) = 4) AS min_full_premium, n_full = 0 AS is_gap
FROM (
  SELECT fips, year, plan_id, list_distinct(list(covered_mental_type)) AS types,
         min(premium) FILTER (premium > 0) AS premium
  FROM charged_benefits JOIN slots USING (search_id) GROUP BY ALL
) GROUP BY fips, year
