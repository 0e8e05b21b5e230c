SELECT 'all' AS scope, NULL::BIGINT AS scanner_id, class_label, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM banknote_scans
GROUP BY class_label
UNION ALL
SELECT 'scanner', scanner_id, class_label, count(*), count(*) / sum(count(*)) OVER (PARTITION BY scanner_id)
FROM banknote_scans
GROUP BY scanner_id, class_label
