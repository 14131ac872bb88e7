SELECT record_id, failed_fields = '' AS is_valid, failed_fields FROM judged_customers
