SELECT column_name, q1, median, q3, lower_fence, upper_fence,
       min(x) FILTER (x BETWEEN lower_fence AND upper_fence) AS lower_whisker,
       max(x) FILTER (x BETWEEN lower_fence AND upper_fence) AS upper_whisker,
       count(*) FILTER (x NOT BETWEEN lower_fence AND upper_fence) AS outlier_count,
       100 * count(*) FILTER (x NOT BETWEEN lower_fence AND upper_fence) / count(*) AS outlier_percent
FROM $staff_numbers JOIN $staff_fences USING (column_name) GROUP BY ALL
