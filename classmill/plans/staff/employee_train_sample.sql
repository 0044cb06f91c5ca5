SELECT * EXCLUDE (split_name) FROM $split_staff WHERE split_name = 'train'
ORDER BY md5('42:sample:' || employee_id), employee_id LIMIT 5000
