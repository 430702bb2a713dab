SELECT * FROM $sales_conform
