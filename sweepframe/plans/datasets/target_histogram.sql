WITH loads AS (
    SELECT heating_load AS x, count(*) OVER () AS n, min(x) OVER () AS lo, max(x) OVER () - lo AS span,
           quantile_cont(x, 0.75) OVER () - quantile_cont(x, 0.25) OVER () AS iqr
    FROM buildings
    WHERE isfinite(heating_load)
), binned AS (
    SELECT lo, span,
           if(span = 0, 1, ceil(span / least(span / (log2(n) + 1), 2 * nullif(iqr, 0) / pow(n, 1 / 3))))::INT AS k,
           if(span = 0, 0, least(floor((k * (x - lo)) / span), k - 1)) AS bin
    FROM loads
), bins AS (
    SELECT *, unnest(range(k))::INT AS bin FROM (SELECT DISTINCT lo, span, k FROM binned)
)
SELECT bins.bin, lo + bins.bin * span / k AS bin_low, lo + (bins.bin + 1) * span / k AS bin_high,
       coalesce(frequency, 0) AS frequency
FROM bins
LEFT JOIN (SELECT bin, count(*) AS frequency FROM binned GROUP BY bin) USING (bin)
