-- DuckDB counts edits in bytes, so each pair's characters are first renamed to single bytes.
WITH headers AS (
    SELECT workbook_id, unnest(cells) AS header
    FROM sheet_rows
    WHERE sheet IN ('Prices with taxes, per CTR', 'Prices wo taxes, per CTR')
          AND row_idx > 0 AND cells[2] = 'Date'
       OR sheet = 'Prices wo taxes, UK' AND row_idx = 7
       OR sheet = 'Prices with taxes, UK' AND row_idx = 5
),
unlisted AS (
    SELECT header, count(*) AS occurrences, count(DISTINCT workbook_id) AS workbook_count
    FROM headers ANTI JOIN header_aliases USING (header)
    WHERE @cell{header} IS NOT NULL
    GROUP BY header
),
pairs AS (
    SELECT unlisted.*, known.header AS closest_header, column_name AS closest_column, priority,
           array_to_string(list_distinct(string_split(unlisted.header || known.header, '')), '') AS letters,
           array_to_string(list_transform(range(1, 128), lambda code: chr(code::INTEGER)), '') AS bytes
    FROM unlisted, header_aliases AS known
)
SELECT header, occurrences, workbook_count, closest_header, closest_column,
       levenshtein(translate(header, letters, bytes),
                   translate(closest_header, letters, bytes))::INTEGER AS distance
FROM pairs
QUALIFY row_number() OVER (PARTITION BY header ORDER BY distance, priority, closest_header) = 1
