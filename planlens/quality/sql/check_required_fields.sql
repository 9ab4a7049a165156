WITH needs AS (
  SELECT search_id, page_no, plan_pos, plan_id, plan AS item, '' AS prefix,
         unnest(['id', 'name', 'premium']) AS name
  FROM page_plans SEMI JOIN page_sharings USING (search_id, page_no, plan_pos)
  UNION ALL
  SELECT search_id, page_no, plan_pos, plan_id, plan, '', 'id'
  FROM page_plans SEMI JOIN page_deductibles USING (search_id, page_no, plan_pos)
  UNION ALL
  SELECT search_id, page_no, plan_pos, plan_id, benefit, format('benefits[{}].', benefit_pos),
         unnest(['type', 'name', 'covered'])
  FROM page_sharings
  UNION ALL
  SELECT search_id, page_no, plan_pos, plan_id, sharing,
         format('benefits[{}].cost_sharings[{}].', benefit_pos, sharing_pos),
         unnest(['network_tier', 'copay_amount', 'coinsurance_rate', 'display_string'])
  FROM page_sharings
  UNION ALL
  SELECT search_id, page_no, plan_pos, plan_id, deductible, format('deductibles[{}].', deductible_pos),
         unnest(['network_tier', 'type', 'amount', 'family_cost'])
  FROM page_deductibles
)
SELECT DISTINCT search_id, page_no, plan_pos, plan_id, prefix || name AS path,
       CASE WHEN kind IS NULL THEN 'missing'
            WHEN name = 'covered' AND kind NOT IN ('NULL', 'BOOLEAN') THEN 'wrong_type'
            WHEN name IN ('premium', 'copay_amount', 'coinsurance_rate', 'amount')
             AND kind NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 'wrong_type' END AS problem
FROM (SELECT *, json_type(item, '$.' || name) AS kind FROM needs)
WHERE problem IS NOT NULL
