SELECT search_id, plan_id, listings.premium, count(DISTINCT benefit_type) AS n_covered_types,
       min(copay) AS min_copay, max(copay) AS max_copay,
       min(coinsurance_rate) AS min_coinsurance, max(coinsurance_rate) AS max_coinsurance
FROM listings
LEFT JOIN (FROM charged_benefits WHERE covered_mental_type IS NOT NULL) USING (search_id, plan_id)
GROUP BY ALL
