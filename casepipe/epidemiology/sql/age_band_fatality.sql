-- Cases, deaths and fatality per age band and sex.
WITH banded AS (
    SELECT *,
           floor(edad / CASE unidad_medida WHEN 2 THEN 12 WHEN 3 THEN 365 ELSE 1 END)::INT AS years_old,
           CASE WHEN years_old BETWEEN 80 AND 120 THEN '80+'
                WHEN years_old BETWEEN 0 AND 79 THEN (years_old // 10 * 10) || '-' || (years_old // 10 * 10 + 9)
                ELSE 'unknown' END AS age_band
    FROM case_reports
)
SELECT age_band, upper(trim(sexo, ' ')) AS sexo, count(*) AS casos_totales,
       count(*) FILTER (estado = 'FALLECIDO') AS fallecidos, 100 * fallecidos / casos_totales AS fatality_pct,
       casos_totales / (SELECT count(*) FROM case_reports) AS case_share
FROM banded
GROUP BY 1, 2
