WITH scaler AS (
    SELECT feature_mean, feature_std FROM {{most_trained_networks}} WHERE problem_name = 'regression'
), scaled AS (
    SELECT row_id,
           [if(isfinite(x), (x - mean[k]) / std[k], NULL) FOR x, k IN [x1, x2, x3, x4, x5, x6, x7, x8]] AS z
    FROM (
        SELECT *, (SELECT feature_mean FROM scaler) AS mean, (SELECT feature_std FROM scaler) AS std
        FROM building_features
    )
)
SELECT row_id, z[1] AS z1, z[2] AS z2, z[3] AS z3, z[4] AS z4, z[5] AS z5, z[6] AS z6, z[7] AS z7, z[8] AS z8
FROM scaled
