WITH last_sightings AS (
  SELECT fips, year, search_id, page_no, plan_pos, premium
  FROM page_plans JOIN slots USING (search_id) WHERE has_string_id AND fips IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY fips, year, plan_id
    ORDER BY fetched_at DESC, search_id DESC, page_no DESC, plan_pos DESC) = 1
), coverage AS (
  SELECT search_id, page_no, plan_pos, count(DISTINCT benefit_type) = 4 AS is_full
  FROM page_benefits JOIN mental_types USING (benefit_type) WHERE covered GROUP BY ALL
)
SELECT fips, year, count(*) AS n_plans, count(*) FILTER (is_full) AS n_full,
       min(premium) FILTER (is_full AND premium > 0) AS min_full_premium
FROM last_sightings LEFT JOIN coverage USING (search_id, page_no, plan_pos)
GROUP BY ALL
