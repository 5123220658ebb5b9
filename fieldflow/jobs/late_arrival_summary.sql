WITH b AS (
  SELECT 'well' AS store, _sourcename, _year, _month, _day, _time, _real_time FROM well_store
  UNION ALL SELECT 'collector', _sourcename, _year, _month, _day, _time, _real_time FROM collector_store)
SELECT store, _sourcename, _year || '-' || _month || '-' || _day AS day, count(*) AS rows,
       count(*) FILTER (WHERE _real_time - _time > 86400000) AS late_rows,
       count(*) FILTER (WHERE _real_time IS NULL) AS no_receipt
FROM b GROUP BY store, _sourcename, _year, _month, _day
