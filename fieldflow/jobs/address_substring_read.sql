WITH p AS (
  SELECT *, concat_ws('/', '_time_range=' || _time_range, '_year=' || _year, '_month=' || _month, '_day=' || _day,
         '_department_num=' || coalesce(_department_num, '__HIVE_DEFAULT_PARTITION__'),
         '_deposit=' || coalesce(_deposit, '__HIVE_DEFAULT_PARTITION__'),
         '_pad_num=' || coalesce(_pad_num, '__HIVE_DEFAULT_PARTITION__'),
         '_object=' || coalesce(_object, '__HIVE_DEFAULT_PARTITION__'),
         '_sourcename=' || coalesce(_sourcename, '__HIVE_DEFAULT_PARTITION__'),
         '_well_num=' || coalesce(_well_num, '__HIVE_DEFAULT_PARTITION__'),
         '_storage=' || coalesce(_storage, '__HIVE_DEFAULT_PARTITION__')) AS path
  FROM well_store)
SELECT _pad_num, _object, count(*) AS rows FROM p
WHERE contains(path, '_pad_num=1') AND contains(path, 'скважина_4')
GROUP BY _pad_num, _object
