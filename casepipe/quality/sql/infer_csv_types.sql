-- The narrowest type that holds all values of each column of each file.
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
    SELECT file_id, text AS header_text, fields AS names FROM records WHERE record_no = 0
), cells AS (
    SELECT file_id, generate_subscripts(fields, 1) AS position, nullif(unnest(fields), '') AS cell
    FROM records JOIN headers USING (file_id)
    WHERE record_no <> 0 AND len(fields) = len(names) AND text NOT IN (header_text, chr(65279) || header_text)
), typed AS (
    SELECT file_id, position, count(*) AS filled,
           bool_and(regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS INT) IS NOT NULL) AS is_int,
           bool_and(regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL) AS is_bigint,
           bool_and(regexp_full_match(cell, '[+-]?\d+(\.\d+)?')) AS is_double,
           bool_and(regexp_full_match(cell, '\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d\.\d{3}| \d\d:\d\d:\d\d)')
                    AND try_strptime(cell, ['%Y-%m-%dT%H:%M:%S.%g', '%Y-%m-%d %H:%M:%S']) IS NOT NULL) AS is_timestamp
    FROM cells
    WHERE cell IS NOT NULL
    GROUP BY ALL
)
SELECT file_id, position::INT AS position, column_name, coalesce(filled, 0) AS filled,
       CASE WHEN is_int THEN 'int' WHEN is_bigint THEN 'bigint' WHEN is_double THEN 'double'
            WHEN is_timestamp THEN 'timestamp' ELSE 'string' END AS inferred_type
FROM (SELECT file_id, generate_subscripts(names, 1) AS position, unnest(names) AS column_name FROM headers)
LEFT JOIN typed USING (file_id, position)
