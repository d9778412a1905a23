-- National totals and mortality.
WITH dated AS (
    SELECT *, coalesce(fecha_diagnostico, fecha_reporte_web)::DATE AS fecha FROM case_reports WHERE fecha IS NOT NULL
)
SELECT count(*) AS total_casos,
       count(*) FILTER (estado = 'FALLECIDO') AS total_fallecidos,
       count(*) FILTER (recuperado = 'RECUPERADO') AS total_recuperados,
       round((total_fallecidos / nullif(total_casos, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS tasa_mortalidad
FROM dated
