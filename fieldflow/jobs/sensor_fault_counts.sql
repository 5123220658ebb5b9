WITH u AS (
  UNPIVOT (SELECT _object, adkuWellInputP, adkuWellZatrubP, adkuWellBufferP, adkuWellStatus, adkuWellLiquidDebit,
                  adkuWellInputT, adkuWellUstT FROM well_store)
  ON adkuWellInputP, adkuWellZatrubP, adkuWellBufferP, adkuWellStatus, adkuWellLiquidDebit, adkuWellInputT, adkuWellUstT
  INTO NAME metric VALUE v)
SELECT * FROM (
  SELECT _object, metric, count(v) AS rows, count(*) FILTER (WHERE v = -9999.0) AS fault_rows,
         count(*) FILTER (WHERE isnan(v)) AS nan_rows
  FROM u GROUP BY _object, metric)
WHERE fault_rows + nan_rows > 0
