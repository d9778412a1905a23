-- Cases, deaths, recoveries and mortality per department name.
WITH dated AS (
    SELECT *, coalesce(fecha_diagnostico, fecha_reporte_web)::DATE AS fecha FROM case_reports WHERE fecha IS NOT NULL
)
SELECT departamento_nom,
       count(*) AS casos_totales,
       count(*) FILTER (estado = 'FALLECIDO') AS fallecidos,
       count(*) FILTER (recuperado = 'RECUPERADO') AS recuperados,
       round((fallecidos / casos_totales * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS tasa_mortalidad
FROM dated
GROUP BY departamento_nom
