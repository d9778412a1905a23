-- Each day before and after the revisions received from 2021-04-15 on, and whether its rows differ.
WITH early_winners AS (
    SELECT * FROM case_revisions WHERE received_at < '2021-04-15'
    QUALIFY row_number() OVER (PARTITION BY id_de_caso ORDER BY published_at DESC, revision_id DESC) = 1
), winners AS (
    SELECT * FROM case_revisions
    QUALIFY row_number() OVER (PARTITION BY id_de_caso ORDER BY published_at DESC, revision_id DESC) = 1
), at_start AS (
    SELECT * FROM case_reports ANTI JOIN early_winners USING (id_de_caso)
    UNION ALL BY NAME
    SELECT * EXCLUDE (revision_id, published_at, received_at, withdrawn) FROM early_winners WHERE NOT withdrawn
), at_end AS (
    SELECT * FROM case_reports ANTI JOIN winners USING (id_de_caso)
    UNION ALL BY NAME
    SELECT * EXCLUDE (revision_id, published_at, received_at, withdrawn) FROM winners WHERE NOT withdrawn
), tagged AS (
    SELECT *, 1 AS was, 0 AS is_now FROM at_start
    UNION ALL
    SELECT *, 0, 1 FROM at_end
), distinct_rows AS (
    SELECT * EXCLUDE (was, is_now), sum(was) AS was, sum(is_now) AS is_now FROM tagged GROUP BY ALL
)
SELECT year(fecha_reporte_web)::INT AS anio, month(fecha_reporte_web)::INT AS mes, day(fecha_reporte_web)::INT AS dia,
       sum(was)::BIGINT AS rows_before,
       sum(is_now)::BIGINT AS rows_after,
       coalesce(sum(is_now) FILTER (estado = 'FALLECIDO'), 0)::BIGINT AS fallecidos,
       bool_or(was <> is_now) AS changed
FROM distinct_rows
GROUP BY ALL
