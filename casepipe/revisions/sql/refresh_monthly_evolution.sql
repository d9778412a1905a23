-- The monthly report, recomputed on the fully revised cases.
WITH winners AS (
    SELECT * FROM case_revisions
    QUALIFY row_number() OVER (PARTITION BY id_de_caso ORDER BY published_at DESC, revision_id DESC) = 1
), revised AS (
    SELECT * FROM case_reports ANTI JOIN winners USING (id_de_caso)
    UNION ALL BY NAME
    SELECT * EXCLUDE (revision_id, published_at, received_at, withdrawn) FROM winners WHERE NOT withdrawn
)
SELECT strftime(coalesce(fecha_diagnostico, fecha_reporte_web)::DATE, '%Y-%m') AS anio_mes,
       departamento_nom,
       count(*) AS casos_totales,
       count(*) FILTER (estado = 'FALLECIDO') AS fallecidos,
       count(*) FILTER (recuperado = 'RECUPERADO') AS recuperados
FROM revised
WHERE anio_mes IS NOT NULL
GROUP BY ALL
