SELECT * EXCLUDE (plan_id, amount), count(*) AS n_values, count(*) FILTER (amount = 0) AS n_zero,
       quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.5) AS p50,
       quantile_cont(amount, 0.75) AS p75
FROM (
  SELECT DISTINCT year, metal_level, network_tier, deductible_type, family_cost,
         plan_id, deductible_amount AS amount
  FROM stored_deductibles JOIN listings USING (search_id, plan_id) JOIN slots USING (search_id)
  WHERE deductible_amount IS NOT NULL
) GROUP BY ALL
