SELECT network_id, layer::INT AS layer, unit::INT AS unit, avg(a) AS mean_activation, max(a) AS max_activation,
       avg((a = 0)::INT) AS zero_share, bool_and(a = 0) AS dead
FROM (
    SELECT network_id, layer, generate_subscripts(x, 1) AS unit, unnest(x) AS a
    FROM {{layer_values}}
    WHERE usable AND layer > 0 AND NOT is_last
)
GROUP BY ALL
