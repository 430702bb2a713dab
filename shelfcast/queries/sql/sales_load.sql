SELECT * EXCLUDE (file_id, line_no) FROM $sales_conform ANTI JOIN $sales_violations USING (file_id)
