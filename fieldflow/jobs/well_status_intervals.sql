WITH r AS (SELECT _object, _time, max(adkuWellStatus) AS s FROM well_store GROUP BY _object, _time),
f AS (SELECT * FROM r WHERE s IS NOT NULL),
m AS (SELECT *, CASE WHEN lag(s) OVER (PARTITION BY _object ORDER BY _time) IS NOT DISTINCT FROM s THEN 0 ELSE 1 END AS b FROM f),
g AS (SELECT *, sum(b) OVER (PARTITION BY _object ORDER BY _time ROWS UNBOUNDED PRECEDING) AS run FROM m)
SELECT _object, max(s) AS status, min(_time) AS start_time, max(_time) AS end_time, count(*) AS readings
FROM g GROUP BY _object, run
