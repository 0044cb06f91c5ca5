SELECT DISTINCT employee_id, column_name, if(x < lower_fence, 'low', 'high') AS side, x AS observed,
       if(x < lower_fence, lower_fence, upper_fence) AS fence
FROM $staff_numbers JOIN $staff_fences USING (column_name) WHERE x NOT BETWEEN lower_fence AND upper_fence
