SELECT search_id, plan_id,
       deductible ->> 'network_tier' AS network_tier,
       deductible ->> 'type' AS deductible_type,
       try_cast((deductible -> 'amount')::VARCHAR AS DOUBLE) AS deductible_amount,
       deductible ->> 'family_cost' AS family_cost,
       CASE WHEN json_exists(deductible, '$.display_string') THEN deductible ->> 'display_string'
            ELSE '' END AS display_string
FROM page_deductibles
