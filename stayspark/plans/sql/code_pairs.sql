-- One row per diagnosis and dictionary row of the same code.
SELECT hadm_id, icd9_code,
       try_cast(array_to_string(regexp_extract_all(icd9_code, '[0-9]'), '') AS BIGINT) AS number
FROM diagnoses_icd JOIN d_icd_diagnoses USING (icd9_code)
