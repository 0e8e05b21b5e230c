-- Every recorded run twice: under its optimizer and under its architecture.
SELECT *, unnest(['optimizer', 'architecture']) AS factor, unnest([optimizer, architecture]) AS group_name
FROM {{recorded_runs}}
