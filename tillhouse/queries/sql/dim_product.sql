SELECT * EXCLUDE (source_file, failure_reasons) FROM conform_products WHERE failure_reasons = ''
