-- Every case with the most beds of any capacity row of its municipality name.
WITH beds AS (
    SELECT translate(upper(trim(municipio, ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') AS name_key,
           max(camas) AS camas, max(camas_uci) AS camas_uci
    FROM capacity
    GROUP BY ALL
)
SELECT id_de_caso, ciudad_municipio_nom AS municipio_nom, fecha_reporte_web AS fecha_reporte, camas, camas_uci
FROM case_reports LEFT JOIN beds ON name_key = translate(upper(trim(ciudad_municipio_nom, ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN')
