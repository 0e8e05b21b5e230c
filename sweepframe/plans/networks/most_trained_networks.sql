-- Each problem's network with the most updates.
SELECT *
FROM networks
QUALIFY row_number() OVER (PARTITION BY problem_name ORDER BY steps_done DESC, network_id) = 1
