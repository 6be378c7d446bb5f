SELECT subject_id, hadm_id,
       date_diff('year', dob, admittime) AS age,
       (gender IS NOT DISTINCT FROM 'M')::BIGINT AS is_male,
       ethnicity, admission_type, insurance, marital_status
FROM admissions JOIN patients USING (subject_id)
