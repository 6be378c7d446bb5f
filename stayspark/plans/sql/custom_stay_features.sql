WITH conditions AS (
    SELECT hadm_id,
           count(*) FILTER (number BETWEEN 39000 AND 45999) AS n_circulatory,
           count(*) FILTER (number BETWEEN 41000 AND 41499) AS n_cardiac,
           count(*) FILTER (number BETWEEN 58000 AND 58999) AS n_renal
    FROM $code_pairs
    GROUP BY ALL
), labs AS (
    SELECT owner_id AS hadm_id,
           avg(valuenum) FILTER (itemid = 51001) AS avg_glucose,
           avg(valuenum) FILTER (itemid = 50983) AS avg_sodium,
           avg(valuenum) FILTER (itemid = 50912) AS avg_creatinine
    FROM $readings
    WHERE source_table = 'labevents' AND micros BETWEEN 0 AND 48 * 3_600_000_000
    GROUP BY ALL
), vitals AS (
    SELECT owner_id AS icustay_id,
           avg(valuenum) FILTER (itemid IN (211, 220045)) AS avg_heart_rate,
           avg(valuenum) FILTER (itemid IN (51, 442, 455, 6701, 220179, 220050)) AS avg_sbp,
           avg(valuenum) FILTER (itemid IN (455, 220179)) AS avg_cuff_sbp,
           avg(valuenum) FILTER (itemid IN (1389, 224000)) AS avg_breathing
    FROM $readings
    WHERE source_table = 'chartevents' AND micros BETWEEN 0 AND 12 * 3_600_000_000
    GROUP BY ALL
)
SELECT *
FROM (
    SELECT icustay_id, subject_id, hadm_id, los_hours, age, is_male,
           ethnicity, admission_type, insurance, marital_status, num_diagnoses
    FROM $stay_features
)
LEFT JOIN conditions USING (hadm_id)
LEFT JOIN labs USING (hadm_id)
LEFT JOIN vitals USING (icustay_id)
