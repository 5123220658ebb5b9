WITH r AS (SELECT _object, _time, _year, _month, _day, max(adkuWellStatus) AS s
           FROM well_store GROUP BY _object, _time, _year, _month, _day)
SELECT _object, _year, _month, _day, count(*) AS readings, count(*) FILTER (WHERE s = 1) AS running,
       CAST(count(*) FILTER (WHERE s = 1) AS DOUBLE) / count(*) AS uptime
FROM r WHERE s IS NOT NULL GROUP BY _object, _year, _month, _day
