WITH t AS (SELECT DISTINCT t FROM (SELECT _time // 1000 AS t FROM well_store UNION ALL SELECT _time // 1000 FROM collector_store)),
d AS (SELECT t, CAST(timezone('Europe/Moscow', to_timestamp(t)) AS DATE) AS d FROM t),
b AS (SELECT t, date_trunc('month', d) + INTERVAL (10 * ((day(d) - 1) // 10)) DAY AS lo, date_trunc('month', d) AS ms FROM d),
h AS (SELECT t, CAST(lo AS DATE) AS lo, CAST(least(lo + INTERVAL 10 DAY, ms + INTERVAL 1 MONTH) AS DATE) AS hi FROM b)
SELECT t, year(lo) || '-' || year(hi) AS _year, month(lo) || '-' || month(hi) AS _month, day(lo) || '-' || day(hi) AS _day,
       epoch(timezone('Europe/Moscow', CAST(lo AS TIMESTAMP)))::BIGINT || '-' || epoch(timezone('Europe/Moscow', CAST(hi AS TIMESTAMP)))::BIGINT AS _time_range
FROM h
