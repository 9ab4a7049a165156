WITH known AS (
  SELECT year, issuer.id AS issuer_id, issuer.name AS name, plan_id, fips, is_full,
         count(issuer.name) OVER (PARTITION BY year, issuer.id, issuer.name) AS n_named
  FROM listings JOIN listing_coverage USING (search_id, plan_id) JOIN slots USING (search_id)
  WHERE issuer.id IS NOT NULL
)
SELECT *, rank() OVER (PARTITION BY year ORDER BY full_share DESC)::INT AS share_rank
FROM (
  SELECT year, issuer_id, first(name ORDER BY n_named DESC, name) AS issuer_name,
         count(DISTINCT plan_id) AS n_plans, count(DISTINCT fips) AS n_counties,
         count(DISTINCT plan_id) FILTER (is_full) AS n_full, n_full / n_plans AS full_share
  FROM known GROUP BY year, issuer_id
)
