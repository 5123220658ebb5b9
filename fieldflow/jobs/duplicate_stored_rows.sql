WITH wd AS (SELECT DISTINCT * FROM well_store),
cd AS (SELECT DISTINCT * FROM collector_store),
w AS (SELECT t._object, t.rows, d.distinct_rows
      FROM (SELECT _object, count(*) AS rows FROM well_store GROUP BY _object) t
      JOIN (SELECT _object, count(*) AS distinct_rows FROM wd GROUP BY _object) d ON t._object IS NOT DISTINCT FROM d._object),
c AS (SELECT t._object, t.rows, d.distinct_rows
      FROM (SELECT _object, count(*) AS rows FROM collector_store GROUP BY _object) t
      JOIN (SELECT _object, count(*) AS distinct_rows FROM cd GROUP BY _object) d ON t._object IS NOT DISTINCT FROM d._object)
SELECT 'well' AS store, _object, rows, distinct_rows, rows - distinct_rows AS repeats FROM w WHERE rows > distinct_rows
UNION ALL
SELECT 'collector', _object, rows, distinct_rows, rows - distinct_rows FROM c WHERE rows > distinct_rows
