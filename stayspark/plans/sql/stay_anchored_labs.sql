WITH results AS (SELECT * FROM $readings WHERE source_table = 'labevents')
SELECT icustay_id,
       avg(valuenum) FILTER (feature_name = 'avg_glucose') AS avg_glucose,
       avg(valuenum) FILTER (feature_name = 'avg_lactate') AS avg_lactate,
       avg(valuenum) FILTER (feature_name = 'avg_creatinine') AS avg_creatinine,
       count(valuenum) AS lab_count_24h
FROM icustays
LEFT JOIN results ON owner_id = hadm_id AND charttime BETWEEN intime AND intime + INTERVAL 1 DAY
GROUP BY ALL
