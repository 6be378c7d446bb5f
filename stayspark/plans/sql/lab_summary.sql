SELECT owner_id AS hadm_id,
       avg(valuenum) FILTER (feature_name = 'avg_glucose') AS avg_glucose,
       avg(valuenum) FILTER (feature_name = 'avg_lactate') AS avg_lactate,
       avg(valuenum) FILTER (feature_name = 'avg_creatinine') AS avg_creatinine,
       count(*) AS lab_count_24h
FROM $first_day_readings
WHERE source_table = 'labevents'
GROUP BY ALL
