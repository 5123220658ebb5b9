WITH r AS (SELECT _object, _time, max(adkuWellLiquidDebit) AS v FROM well_store GROUP BY _object, _time),
h AS (SELECT _object, _time AS t0, v, lead(_time) OVER (PARTITION BY _object ORDER BY _time) AS t1
      FROM r WHERE v IS NOT NULL AND NOT isnan(v) AND v <> -9999.0),
-- local days are numbered from the epoch, three hours ahead of UTC
d AS (SELECT *, unnest(range((t0 + 10800000) // 86400000, (t1 - 1 + 10800000) // 86400000 + 1)) AS n FROM h WHERE t1 IS NOT NULL),
c AS (SELECT _object, n, v, least(t1, (n + 1) * 86400000 - 10800000) - greatest(t0, n * 86400000 - 10800000) AS ms FROM d)
SELECT _object, strftime(DATE '1970-01-01' + n::INTEGER, '%Y-%m-%d') AS day, sum(v * ms) / 86400000 AS volume, sum(ms) / 3600000 AS covered_hours
FROM c GROUP BY _object, n
