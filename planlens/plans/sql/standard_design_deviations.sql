WITH current AS (
  SELECT search_id, plan_id, year, design_type
  FROM listings JOIN slots USING (search_id) SEMI JOIN stored_benefits USING (search_id, plan_id)
  QUALIFY row_number() OVER (PARTITION BY year, plan_id ORDER BY requested_at DESC, search_id DESC) = 1
), terms AS (
  SELECT DISTINCT year, plan_id, benefit_type, covered, coalesce(b.copay, 0) AS copay,
         coalesce(b.coinsurance_rate, 0) AS coinsurance_rate, design_type
  FROM current JOIN stored_benefits b USING (search_id, plan_id)
  WHERE design_type IN ('DESIGN1', 'DESIGN2', 'DESIGN3', 'DESIGN4', 'DESIGN5')
    AND network_tier = 'In-Network' AND benefit_type IS NOT NULL AND covered IS NOT NULL
    AND coalesce(b.copay, b.coinsurance_rate) IS NOT NULL
), peers AS (
  SELECT year, design_type, benefit_type, count(DISTINCT plan_id) AS n_peers FROM terms GROUP BY ALL
), holders AS (
  SELECT year, design_type, benefit_type, covered AS usual_covered, copay AS usual_copay,
         coinsurance_rate AS usual_rate, count(*) AS n_usual
  FROM terms GROUP BY ALL
), usual AS (
  SELECT * FROM holders JOIN peers USING (year, design_type, benefit_type)
  WHERE 2 * n_usual > n_peers
  QUALIFY count(*) OVER (PARTITION BY year, design_type, benefit_type) = 1
)
SELECT * FROM terms JOIN usual USING (year, design_type, benefit_type)
WHERE covered <> usual_covered OR copay <> usual_copay OR coinsurance_rate <> usual_rate
