-- Four rows per usable stay, one for each categorical column.
SELECT icustay_id, los_hours, source_column, coalesce(category, 'Unknown') AS category
FROM $usable_stays
UNPIVOT INCLUDE NULLS (
    category FOR source_column IN (ethnicity, admission_type, insurance, marital_status)
)
