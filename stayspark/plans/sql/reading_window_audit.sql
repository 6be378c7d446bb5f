SELECT source_table, itemid,
       CASE WHEN owner_id IS NULL THEN 'no_owner'
            WHEN NOT owner_known THEN 'unknown_owner'
            WHEN micros IS NULL THEN 'no_time'
            WHEN micros < 0 THEN 'before'
            WHEN micros > 86400000000 THEN 'after'
            WHEN valuenum IS NULL THEN 'no_value'
            ELSE 'counted' END AS outcome,
       count(*) AS n_readings
FROM $readings
GROUP BY ALL
