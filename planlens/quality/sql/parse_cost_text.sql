SELECT display_string, copay, coinsurance_rate,
       try_cast(replace(regexp_extract(display_string, '\$(\d+(,\d{3})*(\.\d+)?)', 1), ',', '') AS DOUBLE)
         AS text_copay,
       try_cast(replace(regexp_extract(display_string, '(\d+(,\d{3})*(\.\d+)?)%', 1), ',', '') AS DOUBLE)
         / 100 AS text_rate,
       contains(lower(display_string), 'after deductible') AS after_deductible,
       coalesce(abs(text_copay - coalesce(copay, 0)) > 0.001
                OR abs(text_rate - coalesce(coinsurance_rate, 0)) > 0.001, false) AS mismatch,
       n_rows
FROM (
  SELECT display_string, copay, coinsurance_rate, count(*) AS n_rows
  FROM stored_benefits WHERE display_string IS NOT NULL GROUP BY ALL
)
