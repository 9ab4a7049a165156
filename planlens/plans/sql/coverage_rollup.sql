SELECT year, grouping(state, metal_level, plan_type)::INT AS level, state, metal_level, plan_type,
       count(DISTINCT plan_id) AS n_plans, count(DISTINCT plan_id) FILTER (is_full) AS n_full,
       n_full / n_plans AS full_share
FROM listings JOIN listing_coverage USING (search_id, plan_id) JOIN slots USING (search_id)
GROUP BY year, CUBE (state, metal_level, plan_type)
