-- Terms that the statements in the sql folders share.
WITH mental_types(benefit_type, counterpart) AS (
  VALUES ('MENTAL_BEHAVIORAL_HEALTH_INPATIENT_SERVICES', 'HOSPITAL_STAY'),
         ('MENTAL_BEHAVIORAL_HEALTH_OUTPATIENT_SERVICES', 'PRIMARY_CARE_VISIT'),
         ('SUBSTANCE_ABUSE_DISORDER_INPATIENT_SERVICES', 'HOSPITAL_STAY'),
         ('SUBSTANCE_ABUSE_DISORDER_OUTPATIENT_SERVICES', 'PRIMARY_CARE_VISIT')
), slots AS (
  SELECT search_id, fips, state, zipcode, coalesce(year, 2025) AS year, requested_at FROM searches

-- Landed answers, and the JSON objects in them.
), answers AS (
  SELECT * EXCLUDE (doc),
         CASE WHEN error_kind IS NULL THEN json_extract(doc, '$.plans[*]') ELSE [] END AS plans,
         len(plans) AS n_plans,
         CASE WHEN error_kind IS NOT NULL THEN NULL
              WHEN json_type(doc, '$.total') IN ('BIGINT', 'UBIGINT') THEN (doc ->> 'total')::BIGINT
              ELSE 0 END AS total
  FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS doc,
           CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN list_contains(json_keys(doc), 'error') THEN 'api' END AS error_kind
    FROM (SELECT DISTINCT * FROM raw_pages)
  )
), good_pages AS (
  SELECT * FROM answers WHERE error_kind IS NULL
), full_searches AS (
  SELECT search_id FROM good_pages GROUP BY ALL HAVING sum(n_plans) >= arg_max(total, page_no)
), page_plans AS (
  SELECT *, plan ->> 'id' AS plan_id, plan ->> 'name' AS plan_name,
         coalesce(json_type(plan, '$.id') = 'VARCHAR', false) AS has_string_id,
         try_cast((plan -> 'premium')::VARCHAR AS DOUBLE) AS premium
  FROM (
    SELECT search_id, page_no, fetched_at,
           unnest(range(n_plans))::INT AS plan_pos, unnest(plans) AS plan
    FROM good_pages
  )
), page_benefits AS (
  SELECT * EXCLUDE (items), benefit ->> 'type' AS benefit_type, benefit ->> 'name' AS benefit_name,
         CASE (benefit -> 'covered')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS covered
  FROM (
    SELECT *, unnest(range(len(items))) AS benefit_pos, unnest(items) AS benefit
    FROM (SELECT *, json_extract(plan, '$.benefits[*]') AS items FROM page_plans)
  )
), page_sharings AS (
  SELECT * EXCLUDE (items), sharing ->> 'network_tier' AS network_tier,
         try_cast((sharing -> 'copay_amount')::VARCHAR AS DOUBLE) AS copay,
         try_cast((sharing -> 'coinsurance_rate')::VARCHAR AS DOUBLE) AS coinsurance_rate,
         sharing ->> 'display_string' AS display_string
  FROM (
    SELECT *, unnest(range(len(items))) AS sharing_pos, unnest(items) AS sharing
    FROM (SELECT *, json_extract(benefit, '$.cost_sharings[*]') AS items FROM page_benefits)
  )
), page_deductibles AS (
  SELECT * EXCLUDE (items), unnest(range(len(items))) AS deductible_pos, unnest(items) AS deductible
  FROM (SELECT *, json_extract(plan, '$.deductibles[*]') AS items FROM page_plans)

-- The stored tables.
), listings AS (
  SELECT * FROM stored_plans WHERE plan_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY search_id, plan_id ORDER BY plan_pos) = 1
), charged_benefits AS (
  SELECT *,
         CASE WHEN benefit_type LIKE '%INPATIENT%' OR benefit_type = 'HOSPITAL_STAY' THEN 12000
              ELSE 150 END AS price,
         CASE WHEN copay IS NOT NULL OR coinsurance_rate IS NOT NULL
              THEN round(coalesce(copay, 0) + coalesce(coinsurance_rate, 0) * price, 2) END AS charge,
         CASE WHEN covered AND benefit_type IN (SELECT benefit_type FROM mental_types)
              THEN benefit_type END AS covered_mental_type
  FROM stored_benefits WHERE plan_id IS NOT NULL
), latest_benefits AS (
  SELECT * FROM charged_benefits JOIN slots USING (search_id)
  QUALIFY rank() OVER (PARTITION BY year, plan_id ORDER BY requested_at DESC, search_id DESC) = 1
), latest_charges AS (
  SELECT year, plan_id, benefit_type, min(charge) AS charge
  FROM latest_benefits WHERE covered AND network_tier = 'In-Network' GROUP BY ALL
), listing_coverage AS (
  SELECT search_id, plan_id, count(DISTINCT covered_mental_type) = 4 AS is_full
  FROM charged_benefits GROUP BY ALL
), therapy_rows AS (
  SELECT * FROM charged_benefits
  WHERE benefit_type = 'MENTAL_BEHAVIORAL_HEALTH_OUTPATIENT_SERVICES'
    AND network_tier = 'In-Network' AND covered AND charge IS NOT NULL
), visit_charges AS (
  SELECT search_id, plan_id, min(charge) AS visit_charge FROM therapy_rows GROUP BY ALL
), listing_deductibles AS (
  SELECT search_id, plan_id, max(deductible_amount) AS deductible FROM stored_deductibles
  WHERE network_tier = 'In-Network' AND family_cost = 'Individual'
    AND deductible_type IN ('Medical', 'Combined')
  GROUP BY ALL
)
