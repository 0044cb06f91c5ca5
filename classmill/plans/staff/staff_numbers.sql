-- One row per staff row and numeric column; x is null where the value is missing.
SELECT employee_id, is_promoted,
       unnest(['no_of_trainings', 'age', 'previous_year_rating', 'length_of_service', 'avg_training_score'])
           AS column_name,
       unnest([no_of_trainings, age, previous_year_rating, length_of_service, avg_training_score]) AS x
FROM $staff_rows
