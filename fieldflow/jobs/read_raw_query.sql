SELECT _object, adkuWellInputP, adkuWellStatus, _sourcename, _time FROM well_store
WHERE contains(_object, 'скважина_1') AND adkuWellInputP >= 40 AND adkuWellStatus IN (2, 3)
  AND _sourcename <> 'oilwellop' AND _time >= 1575147600000
