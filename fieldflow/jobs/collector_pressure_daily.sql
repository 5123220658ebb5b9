WITH r AS (SELECT _object, _time, _year, _month, _day, max(adkuVrbPcollector) AS v
           FROM collector_store GROUP BY _object, _time, _year, _month, _day)
SELECT _object, _year, _month, _day, count(*) AS readings, min(v) AS min_p, max(v) AS max_p, avg(v) AS avg_p
FROM r WHERE v IS NOT NULL GROUP BY _object, _year, _month, _day
