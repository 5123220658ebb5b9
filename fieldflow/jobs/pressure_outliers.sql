WITH r AS (SELECT _object, _time, max(adkuWellInputP) AS p FROM well_store GROUP BY _object, _time),
v AS (SELECT _object, _time, p AS v FROM r WHERE p IS NOT NULL AND NOT isnan(p) AND p <> -9999.0),
s AS (SELECT _object, avg(v) AS m, stddev_pop(v) AS sd FROM v GROUP BY _object)
SELECT v._object, _time, v AS input_p, (v - m) / sd AS z
FROM v JOIN s ON v._object IS NOT DISTINCT FROM s._object WHERE sd > 0 AND abs(v - m) > 3 * sd
