WITH lines AS (
    SELECT path, map(header, list_transform(fields, lambda field: nullif(nullif(field, ''), 'NaN'))) AS f
    FROM $export_lines
    WHERE line_number > 1 AND len(fields) = 13 AND list_sort(header) = [
        'age', 'avg_training_score', 'awards_won', 'department', 'education', 'employee_id', 'gender', 'is_promoted',
        'length_of_service', 'no_of_trainings', 'previous_year_rating', 'recruitment_channel', 'region']
), typed AS (
    SELECT path, try_cast(f['employee_id'] AS BIGINT) AS employee_id, f['department'] AS department,
           f['region'] AS region, f['education'] AS education, f['gender'] AS gender,
           f['recruitment_channel'] AS recruitment_channel, try_cast(f['no_of_trainings'] AS INT) AS no_of_trainings,
           try_cast(f['age'] AS INT) AS age, try_cast(f['previous_year_rating'] AS DOUBLE) AS previous_year_rating,
           try_cast(f['length_of_service'] AS INT) AS length_of_service, try_cast(f['awards_won'] AS INT) AS awards_won,
           try_cast(f['avg_training_score'] AS DOUBLE) AS avg_training_score,
           try_cast(f['is_promoted'] AS INT) AS is_promoted
    FROM lines
    WHERE list_bool_and([regexp_full_match(f[name], '-?[0-9]+') FOR name IN [
              'employee_id', 'no_of_trainings', 'age', 'length_of_service', 'awards_won', 'is_promoted']])
      AND list_bool_and([f[name] IS NULL
                         OR regexp_full_match(f[name], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                            AND coalesce(isfinite(try_cast(f[name] AS DOUBLE)), false)
                         FOR name IN ['previous_year_rating', 'avg_training_score']])
)
SELECT * FROM typed
WHERE COLUMNS(* EXCLUDE (education, previous_year_rating, avg_training_score)) IS NOT NULL
  AND awards_won IN (0, 1) AND is_promoted IN (0, 1)
