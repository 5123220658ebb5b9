WITH w AS (SELECT _department_num, _deposit, _pad_num, _time, max(adkuWellInputP) AS well_input_p FROM well_store
           WHERE _time >= 1575147600000 AND _time < 1575752400000 GROUP BY _department_num, _deposit, _pad_num, _time),
c AS (SELECT _department_num, _deposit, _pad_num, _time, max(adkuVrbPcollector) AS collector_p FROM collector_store
      WHERE _time >= 1575147600000 AND _time < 1575752400000 GROUP BY _department_num, _deposit, _pad_num, _time)
SELECT coalesce(w._department_num, c._department_num) AS _department_num, coalesce(w._deposit, c._deposit) AS _deposit,
       coalesce(w._pad_num, c._pad_num) AS _pad_num, coalesce(w._time, c._time) AS _time, well_input_p, collector_p
FROM w FULL OUTER JOIN c ON w._department_num IS NOT DISTINCT FROM c._department_num
  AND w._deposit IS NOT DISTINCT FROM c._deposit AND w._pad_num IS NOT DISTINCT FROM c._pad_num AND w._time = c._time
