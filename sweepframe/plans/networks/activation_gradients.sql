WITH inputs AS (
    SELECT row_id, if(isfinite(f1), f1, NULL) AS x, if(isfinite(f1) AND isfinite(f4), f4, NULL) AS g,
           if(x IS NULL, NULL, 1 / (1 + exp(-least(greatest(x, -500), 500)))) AS s
    FROM banknote_scans
)
SELECT row_id, unnest(['relu', 'sigmoid', 'tanh', 'linear']) AS activation,
       unnest([if(x <= 0, 0, x), s, tanh(x), x]) AS activated,
       unnest([if(x <= 0 AND g IS NOT NULL, 0, g), g * s * (1 - s), g * (1 - tanh(x) * tanh(x)), g]) AS gradient
FROM inputs
