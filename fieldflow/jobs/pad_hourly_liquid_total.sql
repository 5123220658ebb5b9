WITH p AS (
  SELECT _deposit, _pad_num, _object, (_time // 3600000) * 3600000 AS hour, max(adkuWellLiquidDebit) AS peak
  FROM well_store GROUP BY _deposit, _pad_num, _object, hour)
SELECT _deposit, _pad_num, hour, sum(peak) AS total_liquid, count(*) AS wells
FROM p WHERE peak IS NOT NULL GROUP BY _deposit, _pad_num, hour
