WITH ranges(range_name, low, high) AS (
    VALUES ('endocrine', 24000, 27999), ('diabetes', 25000, 25099), ('circulatory', 39000, 45999),
           ('cardiac', 41000, 41499), ('respiratory', 46000, 51999), ('renal', 58000, 58999)
)
SELECT hadm_id, range_name, count(*) AS n_entries, count(DISTINCT icd9_code) AS n_codes
FROM $code_pairs JOIN ranges ON number BETWEEN low AND high
GROUP BY ALL
