WITH current AS (
  SELECT search_id, fips, year FROM slots
  WHERE fips IS NOT NULL
    AND search_id IN (SELECT search_id FROM stored_benefits WHERE plan_id = '99990ZZ0010001')
  QUALIFY row_number() OVER (PARTITION BY fips, year ORDER BY requested_at DESC, search_id DESC) = 1
), offers AS (
  SELECT fips, year, plan_id, m.benefit_type, min(premium) FILTER (premium > 0) AS premium,
         min(charge) FILTER (
           covered AND network_tier = 'In-Network' AND b.benefit_type = m.benefit_type) AS charge
  FROM charged_benefits b JOIN current USING (search_id), mental_types m GROUP BY ALL
)
SELECT own.fips, own.year, own.benefit_type, own.charge AS own_charge,
       count(rival.charge) AS n_rivals, min(rival.charge) AS best_rival_charge,
       count(rival.charge) FILTER (own.charge IS NULL OR rival.charge < own.charge) AS n_better,
       count(rival.charge) FILTER (
         (own.charge IS NULL OR rival.charge < own.charge) AND rival.premium < own.premium
       ) AS n_better_cheaper
FROM offers own
LEFT JOIN offers rival ON rival.plan_id <> own.plan_id AND rival.fips = own.fips
  AND rival.year = own.year AND rival.benefit_type = own.benefit_type
WHERE own.plan_id = '99990ZZ0010001' GROUP BY ALL
