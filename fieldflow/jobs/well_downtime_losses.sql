WITH m AS (
  SELECT _object, _time, max(adkuWellStatus) AS status, max(adkuWellLiquidDebit) AS rate FROM well_store GROUP BY _object, _time),
r AS (
  SELECT _object, _time, status = 1 AS running, CASE WHEN NOT isnan(rate) AND rate <> -9999.0 THEN rate END AS rate
  FROM m WHERE NOT isnan(status) AND status <> -9999.0),
p AS (
  SELECT *, lag(running) OVER w AS before,
         last_value(CASE WHEN running THEN rate END IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING) AS last_rate,
         min(CASE WHEN running THEN _time END) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_running
  FROM r WINDOW w AS (PARTITION BY _object ORDER BY _time))
SELECT _object, _time AS start_time, next_running AS end_time, last_rate AS rate, last_rate * (next_running - _time) / 86400000.0 AS lost_volume
FROM p WHERE NOT running AND coalesce(before, true)
