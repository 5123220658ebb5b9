SELECT _deposit, _pad_num, count(*) AS rows FROM well_store GROUP BY _deposit, _pad_num
