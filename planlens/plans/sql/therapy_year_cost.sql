WITH care AS (
  SELECT search_id, plan_id, premium, min(paid + (3000 - paid) / 150 * charge) AS cost
  FROM (
    SELECT search_id, plan_id, listings.premium, charge,
           CASE WHEN display_string ILIKE '%after deductible%' AND deductible > 0
                THEN least(deductible, 3000) ELSE 0 END AS paid
    FROM listings JOIN therapy_rows USING (search_id, plan_id)
    LEFT JOIN listing_deductibles USING (search_id, plan_id)
  ) WHERE premium > 0 GROUP BY ALL
)
SELECT search_id, plan_id, round(cost, 2) AS care_cost, round(12 * premium + cost, 2) AS total_cost,
       rank() OVER (PARTITION BY search_id ORDER BY total_cost)::INT AS cost_rank
FROM care
