SELECT column_name, category, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM $staff_categories WHERE category IS NOT NULL GROUP BY column_name, category
