WITH roles(column_name, column_no, column_role, is_feature) AS (
    VALUES ('icustay_id', 0, 'id', false), ('subject_id', 1, 'id', false),
           ('hadm_id', 2, 'id', false), ('intime', 3, 'other', false),
           ('outtime', 4, 'other', false), ('los_hours', 5, 'label', false),
           ('age', 6, 'numeric', true), ('care_unit', 7, 'categorical', true),
           ('acuity', 8, 'numeric', true), ('weight_kg', 9, 'numeric', true),
           ('ventilated', 10, 'other', true), ('referral', 11, 'categorical', true),
           ('urine_litres', 12, 'numeric', true), ('peak_lactate', 13, 'numeric', true),
           ('prior_stays', 14, 'numeric', true), ('hospital', 15, 'categorical', true)
), cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM $usable_saved_rows)
    UNPIVOT INCLUDE NULLS (cell FOR cell_column IN (COLUMNS(*)))
), counted AS (
    SELECT roles.*, count(cell_column) FILTER (
        cell IS NULL OR (column_role = 'numeric' AND isnan(try_cast(cell AS DOUBLE)))
    ) AS n_missing
    FROM roles LEFT JOIN cells ON cell_column = column_name
    GROUP BY ALL
)
SELECT *, n_missing > 0 AS has_missing FROM counted
