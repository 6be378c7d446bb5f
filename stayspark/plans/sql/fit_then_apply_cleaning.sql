WITH kept AS (
    SELECT icustay_id, los_hours, if(intime >= '2204-01-01', 'val', 'train') AS split,
           [age::DOUBLE, acuity, weight_kg::DOUBLE, ventilated::INT, urine_litres, peak_lactate,
            prior_stays] AS numbers,
           [care_unit, referral, hospital] AS texts
    FROM $usable_saved_rows
), number_cells AS (
    SELECT icustay_id, split, generate_subscripts(numbers, 1) AS place,
           unnest([if(isnan(number), NULL, number) FOR number IN numbers]) AS cell
    FROM kept
), text_cells AS (
    SELECT icustay_id, split, 7 + generate_subscripts(texts, 1) AS place,
           unnest([coalesce(text, 'Unknown') FOR text IN texts]) AS cell
    FROM kept
), learned AS (
    SELECT DISTINCT place, cell AS category FROM text_cells WHERE split = 'train'
), entries AS (
    SELECT icustay_id, place, NULL AS category,
           coalesce(cell, median(cell) FILTER (split = 'train') OVER (PARTITION BY place)) AS entry
    FROM number_cells
    UNION ALL
    SELECT icustay_id, place, category, (cell = category)::INT
    FROM text_cells JOIN learned USING (place)
)
SELECT icustay_id, split, list(entry::FLOAT ORDER BY place, category) AS features,
       los_hours::FLOAT AS label
FROM kept JOIN entries USING (icustay_id)
GROUP BY ALL
