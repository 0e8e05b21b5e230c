WITH overall AS (
    SELECT *, group_name || CASE group_name WHEN 'A1' THEN ' (1 hidden layer)' WHEN 'A2' THEN ' (3 hidden layers)'
                                            ELSE '' END AS label
    FROM {{analysis_report}}
    WHERE scope = 'combined'
)
SELECT file_id,
       max(group_name) FILTER (factor = 'optimizer' AND is_fastest) AS fastest_optimizer,
       max(group_name) FILTER (factor = 'optimizer' AND is_best) AS best_optimizer,
       max(label) FILTER (factor = 'architecture' AND is_fastest) AS faster_architecture,
       max(label) FILTER (factor = 'architecture' AND is_best) AS better_architecture,
       faster_architecture = better_architecture AS same_winner
FROM overall
GROUP BY file_id
