-- Every stay, open or completed, with its own columns and its features.
SELECT * EXCLUDE (lab_count_24h, vitals_count_24h)
FROM $measured_stays
LEFT JOIN $demographics USING (subject_id, hadm_id)
LEFT JOIN $diagnosis_summary USING (hadm_id)
LEFT JOIN $lab_summary USING (hadm_id)
LEFT JOIN $vitals_summary USING (icustay_id)
