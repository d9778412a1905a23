-- Cases per date, with their mean over the last seven dates that have cases.
WITH dated AS (
    SELECT *, coalesce(fecha_diagnostico, fecha_reporte_web)::DATE AS fecha FROM case_reports WHERE fecha IS NOT NULL
), daily AS (
    SELECT fecha, count(*) AS casos_diarios, avg(count(*)) OVER (ORDER BY fecha ROWS 6 PRECEDING) AS mean
    FROM dated
    GROUP BY fecha
)
SELECT fecha, casos_diarios, round(mean::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS promedio_movil_7d
FROM daily
