SELECT _deposit, _pad_num, _object, count(*) AS rows FROM well_store
WHERE _department_num = '4' AND _pad_num IN ('17а', '07')
GROUP BY _deposit, _pad_num, _object
