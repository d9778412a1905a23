-- Each municipality's runs of cases that lie at most 14 days apart.
WITH dated AS (
    SELECT * REPLACE (
        regexp_replace(trim(ciudad_municipio, ' '), '^([0-9]{4})$', '0\1') AS ciudad_municipio
    ), coalesce(fecha_diagnostico, fecha_reporte_web)::DATE AS fecha
    FROM case_reports
    WHERE fecha IS NOT NULL
), starts AS (
    SELECT ciudad_municipio, fecha AS first_day
    FROM dated
    QUALIFY (fecha - lag(fecha) OVER (PARTITION BY ciudad_municipio ORDER BY fecha) <= 14) IS NOT TRUE
)
SELECT d.ciudad_municipio, first_day, max(fecha) AS last_day, count(*) AS casos_totales,
       count(*) FILTER (estado = 'FALLECIDO') AS fallecidos
FROM dated d ASOF JOIN starts s ON d.ciudad_municipio = s.ciudad_municipio AND d.fecha >= s.first_day
GROUP BY ALL
