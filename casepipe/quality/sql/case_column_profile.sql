-- Rows, nulls, different values and longest text of every column in every month of publication.
WITH as_text AS (
    SELECT strftime(fecha_reporte_web::DATE, '%Y-%m') AS anio_mes, COLUMNS(*)::VARCHAR FROM case_reports
), text_columns AS (
    SELECT column_name FROM (DESCRIBE case_reports) WHERE column_type = 'VARCHAR'
)
SELECT anio_mes, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       (max(length(cell)) FILTER (column_name IN (FROM text_columns)))::INT AS max_length
FROM as_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE anio_mes)))
GROUP BY anio_mes, column_name
