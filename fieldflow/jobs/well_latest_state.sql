WITH r AS (SELECT _object, _time, max(adkuWellStatus) AS s, max(adkuWellInputP) AS p FROM well_store GROUP BY _object, _time),
k AS (SELECT *, row_number() OVER (PARTITION BY _object ORDER BY _time DESC) AS rn FROM r WHERE s IS NOT NULL)
SELECT _object, _time AS last_time, s AS status, p AS input_p FROM k WHERE rn = 1
