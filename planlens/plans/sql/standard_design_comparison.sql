SELECT year, metal_level, design, count(*) AS n_plans, avg(premium) AS avg_premium,
       min(charge) AS min_charge, median(charge) AS median_charge, max(charge) AS max_charge
FROM (
  SELECT year, metal_level,
         CASE WHEN regexp_full_match(design_type, 'DESIGN[1-5]') THEN design_type
              ELSE 'NONSTANDARD' END AS design,
         plan_id, avg(premium) AS premium, min(visit_charge) AS charge
  FROM listings JOIN visit_charges USING (search_id, plan_id) JOIN slots USING (search_id)
  WHERE premium > 0 GROUP BY ALL
) GROUP BY ALL
