WITH r AS (
  SELECT _object, _time, _year, _month, max(oilWellopVolumeWater) AS v
  FROM well_store WHERE _sourcename = 'oilwellop'
  GROUP BY _object, _time, _year, _month)
SELECT _object, _year || '-' || _month AS month, count(*) AS readings, avg(v) AS avg_water_cut
FROM r WHERE v IS NOT NULL GROUP BY _object, _year, _month
