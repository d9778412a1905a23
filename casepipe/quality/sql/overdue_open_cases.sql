-- Cases whose current row is active and has been for longer than 99 percent of the closed cases of its severity.
WITH issued AS (
    SELECT fecha_reporte_web FROM case_reports UNION ALL SELECT published_at FROM case_revisions
), publications AS (
    SELECT fecha_reporte_web::DATE AS day, count(*) AS n FROM issued WHERE day IS NOT NULL GROUP BY day
), present AS (
    SELECT min(day) AS today FROM (
        FROM publications
        QUALIFY 100 * sum(n) OVER (ORDER BY day) >= 99 * sum(n) OVER ()
            AND coalesce(lead(day) OVER (ORDER BY day) - day > 60, true)
    )
), winners AS (
    SELECT * EXCLUDE (revision_id, published_at, received_at) FROM case_revisions
    QUALIFY row_number() OVER (PARTITION BY id_de_caso ORDER BY published_at DESC, revision_id DESC) = 1
), standing AS (
    SELECT * FROM case_reports ANTI JOIN winners USING (id_de_caso)
    QUALIFY row_number() OVER (
        PARTITION BY id_de_caso
        ORDER BY fecha_reporte_web DESC, fecha_de_notificaci_n DESC, departamento DESC, departamento_nom DESC,
                 ciudad_municipio DESC, ciudad_municipio_nom DESC, edad DESC, unidad_medida DESC, sexo DESC,
                 fuente_tipo_contagio DESC, ubicacion DESC, estado DESC, pais_viajo_1_cod DESC, pais_viajo_1_nom DESC,
                 recuperado DESC, fecha_inicio_sintomas DESC, fecha_muerte DESC, fecha_diagnostico DESC,
                 fecha_recuperado DESC, tipo_recuperacion DESC, per_etn_ DESC, nom_grupo_ DESC
    ) = 1
    UNION ALL BY NAME
    SELECT * EXCLUDE (withdrawn) FROM winners WHERE NOT withdrawn
), graded AS (
    SELECT id_de_caso,
           regexp_replace(trim(departamento, ' '), '^([0-9])$', '0\1') AS departamento,
           regexp_replace(trim(ciudad_municipio, ' '), '^([0-9]{4})$', '0\1') AS ciudad_municipio,
           upper(trim(estado, ' ')) AS severity, upper(trim(recuperado, ' ')) AS outcome,
           coalesce(fecha_diagnostico, fecha_reporte_web)::DATE AS fecha,
           least(fecha_muerte, fecha_recuperado)::DATE AS closed_on,
           ((FROM present) - fecha)::INT AS days_open
    FROM standing
), limits AS (
    SELECT severity, list_sort(list(closed_on - fecha))[(count(*) * 99 + 99) // 100]::INT AS usual_days
    FROM graded
    WHERE closed_on >= fecha
    GROUP BY severity
)
SELECT id_de_caso, departamento, ciudad_municipio, g.severity, fecha, days_open, usual_days
FROM graded g JOIN limits l ON g.severity IS NOT DISTINCT FROM l.severity
WHERE outcome = 'ACTIVO' AND closed_on IS NULL AND days_open > usual_days
