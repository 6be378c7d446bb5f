-- The bins between the distinct decile edges of the saved frame's label.
WITH labels AS (
    SELECT list(los_hours ORDER BY los_hours) AS sorted, count(*) AS n FROM $usable_saved_rows
), neighbours AS (
    SELECT sorted[1 + k * (n - 1) // 10] AS below, sorted[1 + (k * (n - 1) + 9) // 10] AS above,
           k * (n - 1) % 10 AS tenths
    FROM labels JOIN range(11) AS steps(k) ON n > 0
), edges AS (
    SELECT DISTINCT below + (above - below) * tenths / 10 AS edge FROM neighbours
)
SELECT (row_number() OVER rising - 1)::INT AS bin_no, edge AS lower_edge,
       coalesce(lead(edge) OVER rising, edge) AS upper_edge
FROM edges
WINDOW rising AS (ORDER BY edge)
QUALIFY bin_no = 0 OR lower_edge < upper_edge
