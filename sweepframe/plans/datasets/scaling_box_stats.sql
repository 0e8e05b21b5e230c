WITH cells AS {{usable_values}},
boxes AS (
    SELECT problem_name, feature, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3, 1.5 * (q3 - q1) + 1e-9 AS reach,
           avg(x) AS mean, if(min(x) = max(x), 'Infinity'::DOUBLE, stddev_pop(x)) AS std
    FROM cells
    GROUP BY problem_name, feature
), raw AS (
    SELECT boxes.*,
           min(x) FILTER (x >= q1 - reach) AS whisker_low, max(x) FILTER (x <= q3 + reach) AS whisker_high,
           count(*) FILTER (x < q1 - reach) AS outliers_low, count(*) FILTER (x > q3 + reach) AS outliers_high
    FROM cells
    JOIN boxes USING (problem_name, feature)
    GROUP BY ALL
)
SELECT problem_name, feature, 'raw' AS stage, q1, median, q3, whisker_low, whisker_high, outliers_low, outliers_high
FROM raw
UNION ALL
SELECT problem_name, feature, 'scaled', (q1 - mean) / std, (median - mean) / std, (q3 - mean) / std,
       (whisker_low - mean) / std, (whisker_high - mean) / std, outliers_low, outliers_high
FROM raw
