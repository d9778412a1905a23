-- The national totals over the rows that are in force at the end of each day of revisions.
WITH revisions AS (
    SELECT *, published_at::DATE AS since,
           lead(since) OVER (PARTITION BY id_de_caso ORDER BY published_at, revision_id) AS until
    FROM case_revisions
), versions AS (
    SELECT * FROM revisions WHERE NOT withdrawn
    UNION ALL BY NAME
    SELECT * FROM case_reports
    LEFT JOIN (SELECT id_de_caso, min(since) AS until FROM revisions GROUP BY id_de_caso) USING (id_de_caso)
), spans AS (
    SELECT coalesce(since, '-infinity') AS since, coalesce(until, 'infinity') AS until, count(*) AS cases,
           count(*) FILTER (estado = 'FALLECIDO') AS deaths, count(*) FILTER (recuperado = 'RECUPERADO') AS recoveries
    FROM versions
    WHERE coalesce(fecha_diagnostico, fecha_reporte_web) IS NOT NULL
    GROUP BY ALL
)
SELECT as_of, coalesce(sum(cases), 0)::BIGINT AS total_casos, coalesce(sum(deaths), 0)::BIGINT AS total_fallecidos,
       coalesce(sum(recoveries), 0)::BIGINT AS total_recuperados
FROM (SELECT DISTINCT since AS as_of FROM revisions) LEFT JOIN spans ON since <= as_of AND as_of < until
GROUP BY as_of
