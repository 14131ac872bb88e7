SELECT source_file,
    count(*) AS records,
    count(*) FILTER (failed_fields = '') AS valid,
    count(*) FILTER (failed_fields <> '') AS rejected,
    ltrim(array_to_string(
        list_sort(list_distinct(flatten(list(string_split(failed_fields, ','))))), ','
    ), ',') AS fields_at_fault
FROM judged_supplier_lines
GROUP BY source_file
