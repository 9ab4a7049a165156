WITH RECURSIVE sales AS (
  SELECT DISTINCT year, state, fips, plan_id FROM stored_plans JOIN slots USING (search_id)
  WHERE plan_id IS NOT NULL AND state IS NOT NULL AND fips IS NOT NULL
), local_sales AS (
  SELECT * FROM sales QUALIFY count(DISTINCT state) OVER (PARTITION BY year, plan_id) = 1
), links AS (
  SELECT DISTINCT year, a.fips AS reached, b.fips AS beyond
  FROM local_sales a JOIN local_sales b USING (year, plan_id)
), reach(year, fips, reached) AS (
  SELECT DISTINCT year, fips, fips FROM sales
  UNION
  SELECT year, fips, beyond FROM reach JOIN links USING (year, reached)
), counties AS (
  SELECT year, fips, min(reached) AS region_fips, count(*) AS n_counties FROM reach GROUP BY ALL
)
SELECT counties.*, n_plans
FROM counties JOIN (
  SELECT year, region_fips, count(DISTINCT plan_id) AS n_plans
  FROM counties LEFT JOIN local_sales USING (year, fips) GROUP BY ALL
) USING (year, region_fips)
