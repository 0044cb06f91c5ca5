-- One row per staff row and categorical column, the label included.
SELECT row_id, is_promoted,
       unnest(['department', 'region', 'education', 'gender', 'recruitment_channel', 'awards_won', 'is_promoted'])
           AS column_name,
       unnest([department, region, education, gender, recruitment_channel, awards_won::TEXT, is_promoted::TEXT])
           AS category
FROM (SELECT *, row_number() OVER () AS row_id FROM employees)
