-- The runs of unused case numbers between two used ones.
WITH neighbours AS (
    SELECT lag(id_de_caso) OVER (ORDER BY id_de_caso) AS below, id_de_caso AS above
    FROM (SELECT DISTINCT id_de_caso FROM case_reports)
)
SELECT below + 1 AS first_missing, above - 1 AS last_missing,
       try_cast(above::HUGEINT - below - 1 AS BIGINT) AS missing_numbers
FROM neighbours
WHERE below + 1 < above
