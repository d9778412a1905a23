-- The most frequent name of each municipality code, and the other codes that share it.
WITH coded AS (
    SELECT * REPLACE (
        regexp_replace(trim(ciudad_municipio, ' '), '^([0-9]{4})$', '0\1') AS ciudad_municipio
    )
    FROM case_reports
), spellings AS (
    SELECT ciudad_municipio, ciudad_municipio_nom AS name, count(*) AS n
    FROM coded
    WHERE ciudad_municipio IS NOT NULL AND ciudad_municipio_nom IS NOT NULL
    GROUP BY ALL
), chosen AS (
    SELECT ciudad_municipio, first(name ORDER BY n DESC, name) AS municipio_nom, sum(n)::BIGINT AS casos_totales,
           count(*) AS spellings, (sum(n) - first(n ORDER BY n DESC, name))::BIGINT AS other_spelling_rows
    FROM spellings
    GROUP BY ciudad_municipio
)
SELECT *, count(*) OVER (PARTITION BY translate(upper(trim(municipio_nom, ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN')) - 1 AS namesakes
FROM chosen
