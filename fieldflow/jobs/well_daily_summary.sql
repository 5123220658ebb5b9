WITH r AS (SELECT _object, _time, _year, _month, _day, max(adkuWellLiquidDebit) AS v
           FROM well_store GROUP BY _object, _time, _year, _month, _day)
SELECT _object, _year, _month, _day, count(*) AS readings, min(v) AS min_liquid, max(v) AS max_liquid, avg(v) AS avg_liquid
FROM r WHERE v IS NOT NULL GROUP BY _object, _year, _month, _day
