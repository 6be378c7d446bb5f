WITH numbers AS (
    SELECT los_hours, COLUMNS('^(age|is_male|num_diagnoses|has_|avg_)')::DOUBLE FROM $usable_stays
)
SELECT feature_name, count(number) AS n_stays, avg(number) AS mean_value,
       nullif(corr(number, los_hours), 'NaN'::DOUBLE) AS correlation
FROM numbers UNPIVOT INCLUDE NULLS (number FOR feature_name IN (COLUMNS(* EXCLUDE (los_hours))))
GROUP BY ALL
