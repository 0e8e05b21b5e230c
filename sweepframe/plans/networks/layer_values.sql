-- Every layer's values, before (z) and after (x) its activation, for each network and each sample it can score.
WITH RECURSIVE stack AS (
    SELECT network_id, layer, is_last, part.activation,
           [[weights[j] FOR weights IN part.w] FOR j IN generate_series(1, len(part.w[1]))] AS units
    FROM (
        SELECT *, layer = depth AS is_last
        FROM (
            SELECT network_id, len(layers) AS depth, unnest(layers) AS part, generate_subscripts(layers, 1) AS layer
            FROM networks
        )
    )
), pass AS (
    SELECT network_id, row_id, label, usable, 0 AS layer, false AS is_last, features AS z,
           [(v - feature_mean[k]) / feature_std[k] FOR v, k IN features] AS x
    FROM {{labelled_samples}}
    JOIN networks USING (problem_name)
    WHERE finite
    UNION ALL
    SELECT network_id, row_id, label, usable, layer, is_last, z,
           CASE activation
               WHEN 'relu' THEN [greatest(v, 0) FOR v IN z]
               WHEN 'sigmoid' THEN [1 / (1 + exp(-least(greatest(v, -500), 500))) FOR v IN z]
               WHEN 'tanh' THEN [tanh(v) FOR v IN z]
               ELSE z
           END
    FROM (
        SELECT pass.network_id, row_id, label, usable, stack.layer, stack.is_last, activation,
               [list_dot_product(x, weights) FOR weights IN units] AS z
        FROM pass
        JOIN stack ON stack.network_id = pass.network_id AND stack.layer = pass.layer + 1
    )
)
SELECT * FROM pass
