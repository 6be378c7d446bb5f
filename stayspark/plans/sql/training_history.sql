WITH history AS (
    SELECT run_id, epoch,
           any_value(number) FILTER (metric = 'Loss/train') AS train_loss,
           any_value(number) FILTER (metric = 'Loss/val') AS val_loss,
           any_value(number) FILTER (metric = 'RMSE/val') AS val_rmse
    FROM $final_scalars
    GROUP BY ALL
)
SELECT *, val_loss IS NOT NULL AND row_number() OVER by_loss = 1 AS is_best
FROM history
WINDOW by_loss AS (PARTITION BY run_id ORDER BY val_loss NULLS LAST, epoch)
