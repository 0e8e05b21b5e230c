WITH binned AS (
    SELECT row_id, label::INT AS class_label, feature, min(x) OVER own AS lo, max(x) OVER own AS hi,
           if(lo = hi, 0, least(floor((20 * (x - lo)) / (hi - lo)), 19))::INT AS bin
    FROM {{usable_values}}
    WHERE problem_name = 'classification'
    WINDOW own AS (PARTITION BY feature)
)
SELECT a.feature AS feature_a, b.feature AS feature_b, a.class_label, a.bin AS bin_a, b.bin AS bin_b, count(*) AS n
FROM binned AS a
JOIN binned AS b ON a.row_id = b.row_id AND a.feature < b.feature
GROUP BY ALL
