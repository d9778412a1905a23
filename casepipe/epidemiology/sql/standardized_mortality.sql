-- Each municipality's deaths against the sum of its cases' national death rates by age and sex.
WITH coded AS (
    SELECT * REPLACE (
        regexp_replace(trim(ciudad_municipio, ' '), '^([0-9]{4})$', '0\1') AS ciudad_municipio
    )
    FROM case_reports
), banded AS (
    SELECT *,
           floor(edad / CASE unidad_medida WHEN 2 THEN 12 WHEN 3 THEN 365 ELSE 1 END)::INT AS years_old,
           CASE WHEN years_old BETWEEN 80 AND 120 THEN '80+'
                WHEN years_old BETWEEN 0 AND 79 THEN (years_old // 10 * 10) || '-' || (years_old // 10 * 10 + 9)
                ELSE 'unknown' END AS age_band
    FROM coded
), rated AS (
    SELECT *, avg(if(estado = 'FALLECIDO', 1, 0)) OVER (PARTITION BY age_band, upper(trim(sexo, ' '))) AS national_rate
    FROM banded
)
SELECT ciudad_municipio, count(*) AS casos_totales, count(*) FILTER (estado = 'FALLECIDO') AS fallecidos,
       sum(national_rate) AS expected_deaths, fallecidos / nullif(expected_deaths, 0) AS mortality_ratio
FROM rated
GROUP BY ciudad_municipio
