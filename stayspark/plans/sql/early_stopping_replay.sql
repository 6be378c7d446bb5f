WITH RECURSIVE losses AS MATERIALIZED (
    SELECT run_id, epoch, number, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS step
    FROM $final_scalars
    WHERE metric = 'Loss/val'
), walk AS (
    SELECT run_id, unnest([1, 2, 5, 10]) AS patience, 0::BIGINT AS walked, NULL::INT AS last_epoch,
           0 AS waited, NULL::INT AS best_epoch, 'Infinity'::DOUBLE AS best
    FROM losses
    WHERE step = 1
    UNION ALL
    SELECT walk.run_id, patience, step, epoch, if(number < best, 0, waited + 1),
           if(number < best, epoch, best_epoch), least(number, best)
    FROM walk JOIN losses ON losses.run_id = walk.run_id AND step = walked + 1
    WHERE waited < patience
)
SELECT run_id, patience, waited = patience AS stopped, last_epoch,
       (walked - stopped::INT)::INT AS history_rows, best_epoch,
       if(best_epoch IS NULL, NULL, best) AS best_val_loss
FROM walk
QUALIFY walked = max(walked) OVER (PARTITION BY run_id, patience)
