-- Per month and column: how many occurrences of its values the later download lacks, and what is stored afterwards.
WITH tagged AS (
    SELECT strftime(fecha_reporte_web, '%Y-%m') AS anio_mes, false AS is_new, COLUMNS(*)::VARCHAR FROM case_reports
    UNION ALL
    SELECT strftime(fecha_reporte_web, '%Y-%m'), true, COLUMNS(*)::VARCHAR FROM case_reports_later
), counted AS (
    SELECT anio_mes, column_name, count(*) FILTER (NOT is_new) AS was, count(*) FILTER (is_new) AS now
    FROM tagged UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (anio_mes, is_new))))
    GROUP BY anio_mes, column_name, value
), checks AS (
    SELECT anio_mes, column_name, sum(was)::BIGINT AS rows_before, sum(now)::BIGINT AS rows_new,
           sum(greatest(was - now, 0))::BIGINT AS lost_values, 10 * lost_values > rows_before AS failed
    FROM counted
    GROUP BY anio_mes, column_name
)
SELECT *, CASE WHEN bool_or(failed) OVER () THEN rows_before ELSE rows_new END AS rows_stored FROM checks
