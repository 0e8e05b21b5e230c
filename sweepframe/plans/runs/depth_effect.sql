WITH labelled AS (
    SELECT sweep_id,
           [name || CASE name WHEN 'A1' THEN ' (1 hidden layer)' WHEN 'A2' THEN ' (3 hidden layers)' ELSE '' END
            FOR name IN [fastest, best]] AS labels
    FROM {{sweep_winners}}
    WHERE factor = 'architecture'
)
SELECT sweep_id, labels[1] AS faster_architecture, labels[2] AS better_architecture,
       labels[1] = labels[2] AS same_winner
FROM labelled
