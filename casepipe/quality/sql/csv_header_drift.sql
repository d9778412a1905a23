-- Each file's header against the case columns, and its records that do not fit the header.
WITH texts AS (
    SELECT *, CASE WHEN record_no = 0 AND record_text[1] = chr(65279) THEN record_text[2:] ELSE record_text END AS text
    FROM case_csv_records
), records AS (
    SELECT *,
           CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",\r\n]*),)*') THEN [
               CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS fields
    FROM texts
), headers AS (
    SELECT file_id, [lower(trim(field, ' ')) FOR field IN fields] AS names,
           (SELECT list(column_name) FROM (DESCRIBE case_reports)) AS expected
    FROM records
    WHERE record_no = 0 AND fields IS NOT NULL
)
SELECT file_id,
       CASE WHEN names IS NULL THEN 'no_header' WHEN names = expected THEN 'same'
            WHEN list_sort(names) = list_sort(expected) THEN 'reordered' ELSE 'changed' END AS status,
       array_to_string(list_sort([n FOR n IN expected IF n NOT IN names]), ',') AS missing_columns,
       array_to_string(list_sort([n FOR n IN list_distinct(names) IF n NOT IN expected]), ',') AS new_columns,
       count(*) FILTER (record_no <> 0) AS data_records,
       CASE WHEN names IS NOT NULL THEN count(*) FILTER (record_no <> 0 AND len(fields) IS DISTINCT FROM len(names))
       END AS malformed_records
FROM records LEFT JOIN headers USING (file_id)
GROUP BY file_id, names, expected
