-- Imported cases per country visited.
WITH dated AS (
    SELECT * REPLACE (
        regexp_replace(trim(departamento, ' '), '^([0-9])$', '0\1') AS departamento
    ), coalesce(fecha_diagnostico, fecha_reporte_web)::DATE AS fecha
    FROM case_reports
    WHERE fecha IS NOT NULL
), imported AS (
    SELECT *, count(pais_viajo_1_nom) OVER (PARTITION BY pais_viajo_1_cod, pais_viajo_1_nom) AS name_rows
    FROM dated
    WHERE upper(trim(fuente_tipo_contagio, ' ')) = 'IMPORTADO'
)
SELECT pais_viajo_1_cod, first(pais_viajo_1_nom ORDER BY name_rows DESC, pais_viajo_1_nom) AS country_name,
       count(*) AS casos_totales, min(fecha) AS first_date, max(fecha) AS last_date,
       count(DISTINCT departamento) AS departments, count(*) / (SELECT count(*) FROM imported) AS share
FROM imported
GROUP BY pais_viajo_1_cod
