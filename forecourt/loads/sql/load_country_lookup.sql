WITH split AS (
    SELECT *, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1) AS quoted
    FROM country_file_lines
    WHERE line_no <> 1
),
records AS (
    SELECT file_id, line_no,
           list_transform(quoted,
                          lambda text: if(text[1] = '"', replace(text[2:-2], '""', '"'), text)) AS fields
    FROM split
    WHERE len(quoted) = 4 AND array_to_string(quoted, ',') = line
)
SELECT file_id, line_no, fields[1] AS country_code, fields[2] AS country_name,
       fields[3] AS currency_code, try_cast(fields[4] AS INTEGER) AS euro_year
FROM records
WHERE NOT list_contains(fields[:3], '') AND regexp_full_match(fields[4], '\d{0,4}')
