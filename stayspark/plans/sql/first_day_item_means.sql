SELECT owner_id AS icustay_id, itemid, count(*) AS n_readings, avg(valuenum) AS avg_value
FROM $first_day_readings
WHERE source_table = 'chartevents'
GROUP BY ALL
