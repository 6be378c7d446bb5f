SELECT owner_id AS icustay_id,
       avg(valuenum) FILTER (feature_name = 'avg_heart_rate') AS avg_heart_rate,
       avg(valuenum) FILTER (feature_name = 'avg_sbp') AS avg_sbp,
       avg(valuenum) FILTER (feature_name = 'avg_dbp') AS avg_dbp,
       avg(valuenum) FILTER (feature_name = 'avg_temp') AS avg_temp,
       count(*) AS vitals_count_24h
FROM $first_day_readings
WHERE source_table = 'chartevents'
GROUP BY ALL
