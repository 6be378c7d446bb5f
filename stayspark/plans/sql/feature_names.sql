WITH kept AS (FROM $usable_saved_rows), entries AS (
    SELECT unnest(['age', 'acuity', 'weight_kg', 'ventilated', 'urine_litres', 'peak_lactate',
                   'prior_stays']) AS source_column,
           unnest(range(7)) AS place, NULL AS category, (SELECT count(*) FROM kept) AS n_rows
    UNION ALL
    SELECT source_column, 6 + list_position(['care_unit', 'referral', 'hospital'], source_column),
           coalesce(cell, 'Unknown'), count(*)
    FROM kept UNPIVOT INCLUDE NULLS (cell FOR source_column IN (care_unit, referral, hospital))
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY place, category) - 1)::INT AS feature_no,
       source_column || coalesce('_' || category, '') AS feature_name,
       source_column, category, n_rows
FROM entries
