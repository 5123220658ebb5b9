SELECT _time_range, _year, _month, _day, _department_num, _deposit, _pad_num, _object, _sourcename, _well_num, _storage, _time,
       NULL::DOUBLE AS collector_adkuVrbPcollector, max(adkuWellInputP) AS well_adkuWellInputP
FROM well_store WHERE contains(concat_ws('/', '_pad_num=' || coalesce(_pad_num, '__HIVE_DEFAULT_PARTITION__'), '_object=' || coalesce(_object, '__HIVE_DEFAULT_PARTITION__')), '_pad_num=17а')
GROUP BY _time_range, _year, _month, _day, _department_num, _deposit, _pad_num, _object, _sourcename, _well_num, _storage, _time
UNION ALL
SELECT _time_range, _year, _month, _day, _department_num, _deposit, _pad_num, _object, _sourcename, NULL, NULL, _time,
       max(adkuVrbPcollector), NULL::DOUBLE
FROM collector_store WHERE contains(concat_ws('/', '_pad_num=' || coalesce(_pad_num, '__HIVE_DEFAULT_PARTITION__'), '_object=' || coalesce(_object, '__HIVE_DEFAULT_PARTITION__')), '_pad_num=17а')
GROUP BY _time_range, _year, _month, _day, _department_num, _deposit, _pad_num, _object, _sourcename, _time
