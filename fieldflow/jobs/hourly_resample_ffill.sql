WITH r AS (SELECT _object, _time, max(adkuWellInputP) AS p FROM well_store GROUP BY _object, _time),
k AS (SELECT _object, _time, p, (_time // 3600000) * 3600000 AS hour FROM r WHERE p IS NOT NULL),
hl AS (SELECT _object, hour, arg_max(p, _time) AS last_p FROM k GROUP BY _object, hour),
span AS (SELECT _object, min(hour) AS lo, max(hour) AS hi FROM hl GROUP BY _object),
g AS (SELECT _object, unnest(range(lo, hi + 3600000, 3600000)) AS hour FROM span),
j AS (SELECT g._object, g.hour, hl.last_p FROM g LEFT JOIN hl ON g._object IS NOT DISTINCT FROM hl._object AND g.hour = hl.hour)
SELECT _object, hour, last_value(last_p IGNORE NULLS) OVER (PARTITION BY _object ORDER BY hour ROWS UNBOUNDED PRECEDING) AS input_p,
       last_p IS NOT NULL AS fresh
FROM j
