-- For how many days revisions showed a case in hospital or in intensive care without a break, by the month of entry.
WITH settings AS (
    SELECT DISTINCT id_de_caso, revision_id, published_at,
           CASE WHEN NOT withdrawn THEN upper(trim(ubicacion, ' ')) END AS ubicacion
    FROM case_revisions
), moves AS (
    SELECT * FROM settings
    QUALIFY ubicacion IS DISTINCT FROM lag(ubicacion) OVER (PARTITION BY id_de_caso ORDER BY published_at, revision_id)
), stays AS (
    SELECT ubicacion, strftime(published_at, '%Y-%m') AS anio_mes,
           lead(published_at::DATE) OVER (PARTITION BY id_de_caso ORDER BY published_at, revision_id)
               - published_at::DATE AS days
    FROM moves
    QUALIFY ubicacion IN ('HOSPITAL', 'HOSPITAL UCI') AND days IS NOT NULL
), listed AS (
    SELECT ubicacion, anio_mes, list_sort(list(days)) AS lengths FROM stays GROUP BY ubicacion, anio_mes
)
SELECT ubicacion, anio_mes, len(lengths) AS stays, list_avg(lengths) AS mean_days,
       lengths[(stays + 1) // 2]::INT AS median_days, lengths[(9 * stays + 9) // 10]::INT AS p90_days
FROM listed
