-- The days that each stage of reporting takes, by department and the month in which it ends.
WITH coded AS (
    SELECT * REPLACE (
        regexp_replace(trim(departamento, ' '), '^([0-9])$', '0\1') AS departamento
    )
    FROM case_reports
), stages(stage, departamento, started, ended) AS (
    SELECT 'notification', departamento, fecha_inicio_sintomas::DATE, fecha_de_notificaci_n::DATE FROM coded
    UNION ALL SELECT 'diagnosis', departamento, fecha_de_notificaci_n::DATE, fecha_diagnostico::DATE FROM coded
    UNION ALL SELECT 'publication', departamento, fecha_diagnostico::DATE, fecha_reporte_web::DATE FROM coded
), listed AS (
    SELECT stage, strftime(ended, '%Y-%m') AS anio_mes, departamento, list_sort(list(ended - started)) AS delays
    FROM stages
    WHERE started IS NOT NULL AND ended IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT stage, anio_mes, departamento, len(delays) AS n_registros, list_avg(delays) AS mean_days,
       delays[(n_registros + 1) // 2]::INT AS median_days, delays[(9 * n_registros + 9) // 10]::INT AS p90_days
FROM listed
