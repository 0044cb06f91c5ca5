SELECT employee_id, is_promoted AS label, split_name FROM $split_staff
