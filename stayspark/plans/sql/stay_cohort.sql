SELECT subject_id, hadm_id, icustay_id, intime, outtime, los_hours
FROM $measured_stays
WHERE outtime IS NOT NULL
