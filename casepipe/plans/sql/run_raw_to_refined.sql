-- What each zone holds after a full run. Passing through CSV turns empty text into null.
WITH beds AS (
    SELECT translate(upper(trim(municipio, ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') AS name_key,
           max(camas) AS camas, max(camas_uci) AS camas_uci
    FROM capacity
    WHERE municipio <> ''
    GROUP BY ALL
), trusted AS (
    SELECT c.*, poblacion, camas, coalesce(fecha_diagnostico, fecha_reporte_web)::DATE AS fecha
    FROM case_reports c
    LEFT JOIN population p ON nullif(c.departamento, '') = p.codigo_departamento
    LEFT JOIN beds ON name_key = translate(upper(trim(nullif(ciudad_municipio_nom, ''), ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN')
)
SELECT (SELECT count(*) FROM case_reports) AS raw_cases,
       (SELECT count(*) FROM population) AS raw_population,
       (SELECT count(*) FROM capacity) AS raw_capacity,
       count(*) AS trusted_rows,
       count(DISTINCT [fecha_reporte_web::DATE]) AS trusted_partitions,
       count(poblacion) AS with_population,
       count(camas) AS with_beds,
       count(fecha) AS total_casos,
       count(fecha) FILTER (estado = 'FALLECIDO') AS total_fallecidos
FROM trusted
