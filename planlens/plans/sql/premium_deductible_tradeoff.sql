SELECT state, year, count(*) AS n_plans,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation
FROM (
  SELECT state, year, plan_id, max(deductible) AS x, min(premium) AS y
  FROM listings JOIN listing_deductibles USING (search_id, plan_id) JOIN slots USING (search_id)
  WHERE premium > 0 AND deductible IS NOT NULL GROUP BY ALL
) GROUP BY state, year
