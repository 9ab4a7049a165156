WITH offers AS (
  SELECT state, fips, plan_id, year, arg_max(premium, (requested_at, search_id)) AS premium
  FROM listings JOIN slots USING (search_id) WHERE premium > 0 GROUP BY ALL
)
SELECT state, later.year, count(*) AS n_pairs,
       count(*) FILTER (later.premium > earlier.premium) AS n_raised,
       median(later.premium / earlier.premium) AS median_ratio,
       geomean(later.premium / earlier.premium) AS price_index
FROM offers earlier JOIN offers later USING (state, fips, plan_id)
WHERE later.year = earlier.year + 1 GROUP BY state, later.year
