SELECT year, plan_id, search_id,
       min(copay) FILTER (kind LIKE 'MENTAL%INPATIENT%') AS mental_in_copay,
       min(coinsurance_rate) FILTER (kind LIKE 'MENTAL%INPATIENT%') AS mental_in_rate,
       min(copay) FILTER (kind LIKE 'MENTAL%OUTPATIENT%') AS mental_out_copay,
       min(coinsurance_rate) FILTER (kind LIKE 'MENTAL%OUTPATIENT%') AS mental_out_rate,
       min(copay) FILTER (kind LIKE 'SUBSTANCE%INPATIENT%') AS substance_in_copay,
       min(coinsurance_rate) FILTER (kind LIKE 'SUBSTANCE%INPATIENT%') AS substance_in_rate,
       min(copay) FILTER (kind LIKE 'SUBSTANCE%OUTPATIENT%') AS substance_out_copay,
       min(coinsurance_rate) FILTER (kind LIKE 'SUBSTANCE%OUTPATIENT%') AS substance_out_rate
FROM (
  SELECT *, CASE WHEN network_tier = 'In-Network' THEN covered_mental_type END AS kind
  FROM latest_benefits
) GROUP BY ALL
