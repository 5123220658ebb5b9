WITH p AS (
  SELECT _deposit, _pad_num, _object, CAST(floor(_time / 3600000) AS BIGINT) AS hour, max(adkuWellInputP) AS peak FROM well_store
  WHERE adkuWellInputP IS NOT NULL AND NOT isnan(adkuWellInputP) AND adkuWellInputP <> -9999.0
    AND _deposit IS NOT NULL AND _pad_num IS NOT NULL AND _object IS NOT NULL
  GROUP BY ALL)
SELECT a._deposit, a._pad_num, a._object AS well_a, b._object AS well_b, count(*) AS shared_hours,
       CASE WHEN min(a.peak) < max(a.peak) AND min(b.peak) < max(b.peak) THEN corr(a.peak, b.peak) END AS correlation
FROM p a JOIN p b ON a._deposit = b._deposit AND a._pad_num = b._pad_num AND a.hour = b.hour AND a._object < b._object
GROUP BY ALL HAVING count(*) >= 2
