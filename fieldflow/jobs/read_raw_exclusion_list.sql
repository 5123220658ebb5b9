SELECT _pad_num, _object, adkuWellStatus, count(*) AS rows FROM well_store
WHERE adkuWellStatus NOT IN (1, 0) AND NOT contains(_object, 'скважина_4') AND _deposit = 'Тихоозёрное'
GROUP BY _pad_num, _object, adkuWellStatus
