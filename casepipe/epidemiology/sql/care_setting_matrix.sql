-- Each department's weekly cases by place of care.
WITH dated AS (
    SELECT * REPLACE (
        regexp_replace(trim(departamento, ' '), '^([0-9])$', '0\1') AS departamento
    ), coalesce(fecha_diagnostico, fecha_reporte_web)::DATE AS fecha
    FROM case_reports
    WHERE fecha IS NOT NULL
)
SELECT date_trunc('week', fecha)::DATE AS week_start, departamento,
       count(*) FILTER (setting = 'CASA') AS at_home,
       count(*) FILTER (setting = 'HOSPITAL') AS in_hospital,
       count(*) FILTER (setting = 'HOSPITAL UCI') AS in_icu,
       count(*) FILTER (setting = 'FALLECIDO') AS deceased,
       count(*) - at_home - in_hospital - in_icu - deceased AS other_setting,
       (in_hospital + in_icu) / count(*) AS hospital_share
FROM (SELECT *, upper(trim(ubicacion, ' ')) AS setting FROM dated)
GROUP BY 1, 2
