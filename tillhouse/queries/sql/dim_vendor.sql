SELECT vendor_id, vendor_name FROM conform_vendors WHERE failure_reasons = ''
