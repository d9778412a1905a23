-- The cases whose row that was published last is new, differs or is gone in the later download.
WITH standing AS (
    FROM (SELECT false AS is_later, * FROM case_reports UNION ALL SELECT true, * FROM case_reports_later)
    QUALIFY row_number() OVER (
        PARTITION BY is_later, id_de_caso
        ORDER BY fecha_reporte_web DESC, fecha_de_notificaci_n DESC, departamento DESC, departamento_nom DESC,
                 ciudad_municipio DESC, ciudad_municipio_nom DESC, edad DESC, unidad_medida DESC, sexo DESC,
                 fuente_tipo_contagio DESC, ubicacion DESC, estado DESC, pais_viajo_1_cod DESC, pais_viajo_1_nom DESC,
                 recuperado DESC, fecha_inicio_sintomas DESC, fecha_muerte DESC, fecha_diagnostico DESC,
                 fecha_recuperado DESC, tipo_recuperacion DESC, per_etn_ DESC, nom_grupo_ DESC
    ) = 1
), earlier AS (
    SELECT false AS withdrawn, * EXCLUDE (is_later) FROM standing WHERE NOT is_later
), later AS (
    SELECT false AS withdrawn, * EXCLUDE (is_later) FROM standing WHERE is_later
)
SELECT TIMESTAMPTZ '2021-03-28 00:00:00Z' AS published_at, * FROM (
    (FROM later EXCEPT FROM earlier)
    UNION ALL BY NAME
    SELECT true AS withdrawn, id_de_caso FROM earlier ANTI JOIN later USING (id_de_caso)
)
