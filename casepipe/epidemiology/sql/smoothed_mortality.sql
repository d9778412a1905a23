-- Each municipality's mortality ratio, pulled towards 1 as far as chance can explain its distance.
WITH banded AS (
    SELECT regexp_replace(trim(ciudad_municipio, ' '), '^([0-9]{4})$', '0\1') AS code,
           if(estado = 'FALLECIDO', 1, 0) AS died, upper(trim(sexo, ' ')) AS sex,
           floor(edad / CASE unidad_medida WHEN 2 THEN 12 WHEN 3 THEN 365 ELSE 1 END)::INT AS years_old,
           CASE WHEN years_old BETWEEN 0 AND 120 THEN least(years_old // 10, 8) END AS decade
    FROM case_reports
), places AS (
    SELECT code, sum(died)::BIGINT AS deaths, sum(national_rate) AS expected, deaths / nullif(expected, 0) AS raw
    FROM (SELECT *, avg(died) OVER (PARTITION BY decade, sex) AS national_rate FROM banded)
    GROUP BY code
), spread AS (
    SELECT greatest((sum(expected * (raw - 1) ** 2) - count(raw)) / nullif(sum(expected), 0), 0) FROM places
)
SELECT code AS ciudad_municipio, deaths AS fallecidos, expected AS expected_deaths, raw AS mortality_ratio,
       (1 + (FROM spread) * deaths) / (1 + (FROM spread) * expected) AS smoothed_ratio,
       1 - 1 / (1 + (FROM spread) * expected) AS own_weight
FROM places
