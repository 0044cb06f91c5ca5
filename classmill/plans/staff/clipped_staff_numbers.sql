-- Each employee's unfilled numbers, clipped and standardised by the train rows.
WITH numbers AS (
    SELECT DISTINCT employee_id, split_name, column_name, x FROM $staff_numbers JOIN $employee_split USING (employee_id)
)
SELECT * FROM $clipped_and_scaled
