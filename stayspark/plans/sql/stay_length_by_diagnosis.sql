SELECT icd9_code, count(*) AS n_stays, count(DISTINCT subject_id) AS n_patients,
       avg(los_hours) AS mean_hours, median(los_hours) AS median_hours
FROM $stay_cohort JOIN (SELECT DISTINCT * FROM $code_pairs) USING (hadm_id)
WHERE los_hours > 0 AND los_hours <= 720
GROUP BY ALL
