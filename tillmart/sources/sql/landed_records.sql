-- Every record of every landed file. A CSV record with sound quotes has its fields, and any has those that are intact.
-- uses: landed_files
WITH split AS (
    SELECT * EXCLUDE (content), [line FOR line IN regexp_split_to_array(content, '\r?\n') IF line <> ''] AS lines
    FROM landed_files
), numbered AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS record,
           generate_subscripts(lines, 1) - (file_path LIKE '%.csv')::BIGINT AS record_number
    FROM split
), cut AS (
    SELECT *, CASE WHEN file_path LIKE '%.csv' THEN regexp_extract_all(
                  regexp_extract(record || ',', '^( *("([^"]|"")*" *|[^", ][^,]*)?,)*'), ' *("([^"]|"")*" *|[^", ][^,]*)?,'
              ) END AS pieces
    FROM numbered WHERE record_number > 0
)
SELECT * EXCLUDE (pieces),
       [
           nullif(nullif(trim(CASE WHEN bare LIKE '"%' THEN replace(bare[2:-2], '""', '"') ELSE bare END, ' '), ''), 'NULL')
           FOR bare IN [trim(piece[:-2], ' ') FOR piece IN pieces]
       ] AS intact,
       CASE WHEN array_to_string(pieces, '') = record || ',' THEN intact END AS fields
FROM cut
