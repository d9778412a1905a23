-- Every case's codes with leading zeros restored, and the population that they find.
WITH inhabitants AS (
    SELECT regexp_replace(trim(codigo_departamento, ' '), '^([0-9])$', '0\1') AS code, max(poblacion) AS poblacion
    FROM population
    WHERE code IS NOT NULL
    GROUP BY code
)
SELECT id_de_caso,
       regexp_replace(trim(departamento, ' '), '^([0-9])$', '0\1') AS codigo_divipola_departamento,
       regexp_replace(trim(ciudad_municipio, ' '), '^([0-9]{4})$', '0\1') AS codigo_divipola_municipio,
       codigo_divipola_departamento IS DISTINCT FROM departamento
           OR codigo_divipola_municipio IS DISTINCT FROM ciudad_municipio AS changed,
       poblacion
FROM case_reports LEFT JOIN inhabitants ON code = regexp_replace(trim(departamento, ' '), '^([0-9])$', '0\1')
