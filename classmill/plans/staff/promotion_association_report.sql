WITH train AS (SELECT * FROM $filled_staff WHERE split_name = 'train'), numbers AS (
    SELECT * FROM (
        SELECT is_promoted AS label,
               COLUMNS(* EXCLUDE (employee_id, split_name, department, region, education, gender,
                                  recruitment_channel, awards_won))::DOUBLE
        FROM train
    ) UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (label))))
), pairs AS (
    SELECT unnest(['department', 'region', 'education', 'gender', 'recruitment_channel', 'awards_won']) AS column_a,
           'is_promoted' AS column_b,
           unnest([department, region, education, gender, recruitment_channel, awards_won::TEXT]) AS a,
           is_promoted AS b
    FROM train
), strengths AS (
    SELECT feature, 'pearson' AS measure, nullif(corr(x, label), 'NaN'::DOUBLE) AS strength
    FROM numbers GROUP BY feature
    UNION ALL
    SELECT column_a, 'cramers_v', cramers_v FROM $chi_square_of_pairs
)
SELECT *, row_number() OVER (PARTITION BY measure ORDER BY round(strength, 9) DESC NULLS LAST, feature)::INT AS position
FROM strengths
