SELECT * FROM judged_drop_lines WHERE source_file GLOB 'supplier_catalog_*'
