WITH b AS (
  SELECT _deposit, _pad_num, _object, _time, 'well' AS s FROM well_store
  UNION ALL SELECT _deposit, _pad_num, _object, _time, 'collector' FROM collector_store)
SELECT _deposit, count(DISTINCT _pad_num) AS pads,
       count(DISTINCT CASE WHEN s = 'well' THEN _object END) AS wells,
       count(DISTINCT CASE WHEN s = 'collector' THEN _object END) AS collectors,
       min(_time) AS first_time, max(_time) AS last_time
FROM b GROUP BY _deposit
