WITH w AS (SELECT _sourcename, count(*) AS n FROM well_store
           GROUP BY _time_range, _year, _month, _day, _department_num, _deposit, _pad_num, _object, _sourcename, _well_num, _storage, _time),
c AS (SELECT _sourcename, count(*) AS n FROM collector_store
      GROUP BY _time_range, _year, _month, _day, _department_num, _deposit, _pad_num, _object, _sourcename, _time)
SELECT 'well' AS store, _sourcename, sum(n) AS rows, count(*) AS observations, max(n) AS max_rows_per_observation FROM w GROUP BY _sourcename
UNION ALL
SELECT 'collector', _sourcename, sum(n), count(*), max(n) FROM c GROUP BY _sourcename
