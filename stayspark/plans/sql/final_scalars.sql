-- The value that counts for each run, epoch and metric, with NaN as null.
SELECT run_id, epoch, metric, if(isnan(metric_value), NULL, metric_value) AS number
FROM run_scalars
QUALIFY row_number() OVER (
    PARTITION BY run_id, epoch, metric ORDER BY logged_at DESC, metric_value
) = 1
