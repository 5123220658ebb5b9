-- Moscow is three hours ahead of UTC throughout; every firing minute of the span, then the nearest ones.
WITH t AS (
  SELECT DISTINCT CAST(floor(_time / 1000) AS BIGINT) AS t FROM (SELECT _time FROM well_store UNION ALL SELECT _time FROM collector_store)),
m AS (SELECT make_timestamp(2019, 1, 1, 0, 0, 0) + to_minutes(CAST(i AS INTEGER)) AS w FROM range(0, 2 * 366 * 1440) r(i)),
f AS (
  SELECT '0 23 * ? * 1-5 *' AS schedule, w FROM m WHERE minute(w) = 23 AND dayofweek(w) + 1 BETWEEN 1 AND 5
  UNION ALL SELECT '0 0 0 1 1/3 ?', w FROM m WHERE hour(w) = 0 AND minute(w) = 0 AND day(w) = 1 AND month(w) IN (1, 4, 7, 10)
  UNION ALL SELECT '0 0 8,20 * * ?', w FROM m WHERE hour(w) IN (8, 20) AND minute(w) = 0),
g AS (SELECT schedule, CAST(epoch(w) AS BIGINT) - 10800 AS lo FROM f),
h AS (SELECT schedule, lo, lead(lo) OVER (PARTITION BY schedule ORDER BY lo) AS hi FROM g)
SELECT h.schedule, t.t, h.lo, h.hi FROM t JOIN h ON h.lo <= t.t AND t.t < h.hi
