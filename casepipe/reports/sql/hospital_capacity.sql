-- Beds and cases per 100 beds for every municipality name with cases.
WITH dated AS (
    SELECT *, coalesce(fecha_diagnostico, fecha_reporte_web)::DATE AS fecha FROM case_reports WHERE fecha IS NOT NULL
), counted AS (
    SELECT ciudad_municipio_nom AS municipio_nom, count(*) AS casos_totales FROM dated GROUP BY ALL
), beds AS (
    SELECT translate(upper(trim(municipio, ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') AS name_key,
           max(camas) AS camas, max(camas_uci) AS camas_uci
    FROM capacity
    GROUP BY ALL
)
SELECT municipio_nom, camas, camas_uci, casos_totales,
       CASE WHEN camas > 0 THEN round((casos_totales / camas * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
       END AS casos_por_100_camas
FROM counted LEFT JOIN beds ON name_key = translate(upper(trim(municipio_nom, ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN')
