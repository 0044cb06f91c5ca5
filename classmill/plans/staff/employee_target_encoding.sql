WITH cells AS (
    SELECT employee_id, split_name, if(split_name = 'train', is_promoted, NULL) AS known,
           unnest(['department', 'region', 'education', 'gender', 'recruitment_channel', 'awards_won']) AS name,
           unnest([department, region, education, gender, recruitment_channel, awards_won::TEXT]) AS category
    FROM $split_staff
), rates AS (
    SELECT *, coalesce(avg(known) FILTER (category IS NOT NULL) OVER (PARTITION BY name, category),
                       avg(known) OVER (PARTITION BY name)) AS rate
    FROM cells
)
PIVOT rates ON name IN ('department', 'region', 'education', 'gender', 'recruitment_channel', 'awards_won')
USING max(rate) AS te GROUP BY employee_id, split_name
