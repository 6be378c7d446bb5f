WITH numbers AS (
    SELECT COLUMNS(
        ['age', 'acuity', 'weight_kg', 'urine_litres', 'peak_lactate', 'prior_stays']
    )::DOUBLE
    FROM $usable_saved_rows
), cells AS (
    SELECT column_name, if(isnan(cell), NULL, cell) AS number
    FROM numbers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(number) AS n_present, count(*) - count(number) AS n_missing,
       median(number) AS median_value, avg(number) AS mean_value
FROM cells
GROUP BY ALL
