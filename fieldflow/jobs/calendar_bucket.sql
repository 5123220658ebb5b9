WITH t AS (SELECT DISTINCT t FROM (SELECT _time // 1000 AS t FROM well_store UNION ALL SELECT _time // 1000 FROM collector_store)),
cal AS (SELECT * FROM (VALUES ('days_1_11_21_31', [1, 11, 21, 31]), ('days_1_16', [1, 16])) AS c(calendar, days)),
span AS (SELECT date_trunc('month', CAST(timezone('Europe/Moscow', to_timestamp(min(t))) AS DATE)) - INTERVAL 3 MONTH AS m0,
                date_trunc('month', CAST(timezone('Europe/Moscow', to_timestamp(max(t))) AS DATE)) + INTERVAL 3 MONTH AS m1 FROM t),
months AS (SELECT unnest(range(m0, m1, INTERVAL 1 MONTH)) AS m FROM span),
bounds AS (
  SELECT calendar, epoch(timezone('Europe/Moscow', CAST(CAST(m AS DATE) + INTERVAL (d - 1) DAY AS TIMESTAMP)))::BIGINT AS b
  FROM cal, months, unnest(days) AS u(d)
  WHERE month(CAST(m AS DATE) + INTERVAL (d - 1) DAY) = month(m))
SELECT c.calendar, t.t,
       (SELECT max(b) FROM bounds x WHERE x.calendar = c.calendar AND x.b <= t.t) AS lo,
       (SELECT min(b) FROM bounds x WHERE x.calendar = c.calendar AND x.b > t.t) AS hi
FROM t, cal c
