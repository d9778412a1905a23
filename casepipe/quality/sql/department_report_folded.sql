-- The department report with names and statuses compared regardless of spelling.
WITH folded AS (
    SELECT translate(upper(trim(nfc_normalize(departamento_nom), ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') AS departamento_nom,
           translate(upper(trim(nfc_normalize(estado), ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') = 'FALLECIDO' AS died,
           translate(upper(trim(nfc_normalize(recuperado), ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') = 'RECUPERADO' AS recovered,
           estado
    FROM case_reports
    WHERE coalesce(fecha_diagnostico, fecha_reporte_web) IS NOT NULL
)
SELECT departamento_nom,
       count(*) AS casos_totales,
       count(*) FILTER (died) AS fallecidos,
       count(*) FILTER (recovered) AS recuperados,
       count(*) FILTER (died AND estado <> 'FALLECIDO') AS missed_deaths,
       round((fallecidos / casos_totales * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS tasa_mortalidad
FROM folded
GROUP BY departamento_nom
