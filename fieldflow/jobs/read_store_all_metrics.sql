SELECT _time_range, _year, _month, _day, _department_num, _deposit, _pad_num, _object, _sourcename, _time,
       max(_real_time) AS _real_time, max(adkuVrbPcollector) AS adkuVrbPcollector,
       max(adkuVrbPcollector_period) AS adkuVrbPcollector_period
FROM collector_store
WHERE contains(concat_ws('/', '_time_range=' || _time_range, '_year=' || _year, '_month=' || _month, '_day=' || _day,
         '_department_num=' || coalesce(_department_num, '__HIVE_DEFAULT_PARTITION__'),
         '_deposit=' || coalesce(_deposit, '__HIVE_DEFAULT_PARTITION__'),
         '_pad_num=' || coalesce(_pad_num, '__HIVE_DEFAULT_PARTITION__'),
         '_object=' || coalesce(_object, '__HIVE_DEFAULT_PARTITION__'),
         '_sourcename=' || coalesce(_sourcename, '__HIVE_DEFAULT_PARTITION__')), '_pad_num=17а')
GROUP BY _time_range, _year, _month, _day, _department_num, _deposit, _pad_num, _object, _sourcename, _time
