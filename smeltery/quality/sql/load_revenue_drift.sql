-- Compares each load with the others at every band, whether or not the load has rows there.
WITH cells AS (
    SELECT ctrl_timestamp, sign(revenue) * floor(log2(abs(revenue) + 1) * 8) AS band, count(*) AS n
    FROM (SELECT DISTINCT * EXCLUDE (ctrl_filename, ctrl_filepath) FROM bronze_sales)
    WHERE NOT isnan(revenue)
    GROUP BY ALL
),
grid AS (
    SELECT ctrl_timestamp, unnest((SELECT list(DISTINCT band) FROM cells)) AS band
    FROM (SELECT DISTINCT ctrl_timestamp FROM cells)
),
cumulative AS (
    SELECT ctrl_timestamp,
           sum(coalesce(n, 0)) OVER (PARTITION BY ctrl_timestamp ORDER BY band) AS own_so_far,
           sum(n) OVER (ORDER BY band) - own_so_far AS others_so_far,
           sum(n) OVER (PARTITION BY ctrl_timestamp) AS own,
           nullif(sum(n) OVER () - own, 0) AS others
    FROM grid LEFT JOIN cells USING (ctrl_timestamp, band)
)
SELECT ctrl_timestamp, CAST(own AS BIGINT) AS row_count,
       max(abs(own_so_far / own - others_so_far / others)) AS distance,
       coalesce(distance > sqrt(ln(2 / 0.001) / 2 * (1 / own + 1 / others)) AND distance >= 0.2,
                false) AS drifted
FROM cumulative
GROUP BY ctrl_timestamp, own, others
