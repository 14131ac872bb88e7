-- Every line of every supplier file with its fields. Line 1 is the header.
SELECT file_name, received_at, line_number, line,
    list_transform(
        regexp_extract_all(line || ',', '((?:"(?:[^"]|"")*")?[^,]*),', 1),
        lambda field: CASE
            WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field
        END
    ) AS fields
FROM (
    SELECT file_name, received_at,
        unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
    FROM (
        SELECT *, regexp_extract_all(
            content || chr(10),
            '((?:"(?:[^"]|"")*")?[^,\n]*?(?:,(?:"(?:[^"]|"")*")?[^,\n]*?)*?)\r?\n',
            1
        ) AS lines
        FROM supplier_files
        WHERE file_name GLOB '*.csv'
    )
)
