WITH banded AS (
    SELECT *, train_loss_history[-1] AS last, greatest(absolute_floor, relative_tolerance * abs(last)) AS band
    FROM run_records, unnest([1e-3, 1e-2, 5e-2]) r(relative_tolerance), unnest([1e-4, 1e-2]) f(absolute_floor),
         unnest(['optimizer', 'architecture']) v(factor)
), settled AS (
    SELECT *, [if(isfinite(last) AND isfinite(v) AND abs(v - last) <= band, 0, e) FOR v, e IN train_loss_history] strays
    FROM banded
), levels AS (
    SELECT sweep_id, factor, relative_tolerance, absolute_floor,
           if(factor = 'optimizer', optimizer, architecture) AS level, min(run_id) AS first_run,
           avg(least(len(train_loss_history), 1 + list_max(strays))) AS mean
    FROM settled
    GROUP BY ALL
), contenders AS (
    SELECT * FROM levels
    QUALIFY mean <= min(mean) OVER (PARTITION BY sweep_id, factor, relative_tolerance, absolute_floor) + 1e-9
), winners AS (
    SELECT sweep_id, factor, relative_tolerance, absolute_floor, arg_min(level, first_run) AS fastest,
           arg_min(mean, first_run) AS fastest_avg_epoch
    FROM contenders
    GROUP BY ALL
)
SELECT winners.*, winners.fastest = usual.fastest AS same_as_default
FROM winners JOIN winners usual USING (sweep_id, factor)
WHERE usual.relative_tolerance = 1e-2 AND usual.absolute_floor = 1e-4
