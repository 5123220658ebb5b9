SELECT * FROM (
  SELECT _object, (_time // 3600000) * 3600000 AS hour,
         max(CASE WHEN _sourcename = 'adku' THEN adkuWellLiquidDebit END) AS sensor_liquid,
         max(CASE WHEN _sourcename = 'oilwellop' THEN oilWellopAverageLiquidDebit END) AS operator_liquid
  FROM well_store GROUP BY _object, hour)
WHERE sensor_liquid IS NOT NULL OR operator_liquid IS NOT NULL
