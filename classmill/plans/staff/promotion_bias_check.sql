WITH cells AS (
    SELECT column_name, category, label, count(*) FILTER (is_promoted = label) AS row_count, count(*) AS both_labels
    FROM (SELECT *, unnest([0, 1]) AS label FROM $staff_categories)
    WHERE category IS NOT NULL AND column_name <> 'is_promoted'
    GROUP BY column_name, category, label
)
SELECT column_name, category, label, row_count,
       row_count / nullif(sum(row_count) OVER in_label, 0) AS share_in_label,
       both_labels / sum(both_labels) OVER in_label AS overall_share
FROM cells WINDOW in_label AS (PARTITION BY column_name, label)
