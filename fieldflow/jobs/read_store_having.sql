SELECT * FROM (
  SELECT _time_range, _year, _month, _day, _department_num, _deposit, _pad_num, _object, _sourcename, _well_num, _storage,
         _time, max(adkuWellStatus) AS adkuWellStatus, max(adkuWellInputP) AS adkuWellInputP
  FROM well_store
  WHERE contains(concat_ws('/', '_time_range=' || _time_range, '_year=' || _year, '_month=' || _month, '_day=' || _day,
         '_department_num=' || coalesce(_department_num, '__HIVE_DEFAULT_PARTITION__'),
         '_deposit=' || coalesce(_deposit, '__HIVE_DEFAULT_PARTITION__'),
         '_pad_num=' || coalesce(_pad_num, '__HIVE_DEFAULT_PARTITION__'),
         '_object=' || coalesce(_object, '__HIVE_DEFAULT_PARTITION__'),
         '_sourcename=' || coalesce(_sourcename, '__HIVE_DEFAULT_PARTITION__'),
         '_well_num=' || coalesce(_well_num, '__HIVE_DEFAULT_PARTITION__'),
         '_storage=' || coalesce(_storage, '__HIVE_DEFAULT_PARTITION__')), '_pad_num=17а')
  GROUP BY _time_range, _year, _month, _day, _department_num, _deposit, _pad_num, _object, _sourcename, _well_num, _storage, _time)
WHERE adkuWellStatus <> 1 AND adkuWellInputP > 50
