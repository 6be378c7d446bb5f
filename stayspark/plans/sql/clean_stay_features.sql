SELECT icustay_id, subject_id, hadm_id, los_hours,
       coalesce(age, median(age::DOUBLE) OVER ()) AS age,
       coalesce(is_male, median(is_male::DOUBLE) OVER ()) AS is_male,
       coalesce(ethnicity, 'Unknown') AS ethnicity,
       coalesce(admission_type, 'Unknown') AS admission_type,
       coalesce(insurance, 'Unknown') AS insurance,
       coalesce(marital_status, 'Unknown') AS marital_status,
       coalesce(num_diagnoses, median(num_diagnoses::DOUBLE) OVER ()) AS num_diagnoses,
       coalesce(has_diabetes, median(has_diabetes::DOUBLE) OVER ()) AS has_diabetes,
       coalesce(has_cardiac, median(has_cardiac::DOUBLE) OVER ()) AS has_cardiac,
       coalesce(avg_glucose, median(avg_glucose::DOUBLE) OVER ()) AS avg_glucose,
       coalesce(avg_lactate, median(avg_lactate::DOUBLE) OVER ()) AS avg_lactate,
       coalesce(avg_creatinine, median(avg_creatinine::DOUBLE) OVER ()) AS avg_creatinine,
       coalesce(avg_heart_rate, median(avg_heart_rate::DOUBLE) OVER ()) AS avg_heart_rate,
       coalesce(avg_sbp, median(avg_sbp::DOUBLE) OVER ()) AS avg_sbp,
       coalesce(avg_dbp, median(avg_dbp::DOUBLE) OVER ()) AS avg_dbp,
       coalesce(avg_temp, median(avg_temp::DOUBLE) OVER ()) AS avg_temp
FROM $usable_stays
