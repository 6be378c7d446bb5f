SELECT feature_name, itemid, valueuom, count(*) AS n_readings,
       min(valuenum) AS min_value, avg(valuenum) AS avg_value, max(valuenum) AS max_value
FROM $readings
WHERE valuenum IS NOT NULL AND feature_name IS NOT NULL
GROUP BY ALL
