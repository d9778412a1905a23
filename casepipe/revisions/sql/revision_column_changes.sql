-- What each case's winning revision does to its stored rows.
WITH winners AS (
    SELECT * FROM case_revisions
    QUALIFY row_number() OVER (PARTITION BY id_de_caso ORDER BY published_at DESC, revision_id DESC) = 1
), differences AS (
    SELECT id_de_caso, concat_ws(',',
        if(bool_or(c.fecha_reporte_web IS DISTINCT FROM w.fecha_reporte_web), 'fecha_reporte_web', NULL),
        if(bool_or(c.fecha_de_notificaci_n IS DISTINCT FROM w.fecha_de_notificaci_n), 'fecha_de_notificaci_n', NULL),
        if(bool_or(c.departamento IS DISTINCT FROM w.departamento), 'departamento', NULL),
        if(bool_or(c.departamento_nom IS DISTINCT FROM w.departamento_nom), 'departamento_nom', NULL),
        if(bool_or(c.ciudad_municipio IS DISTINCT FROM w.ciudad_municipio), 'ciudad_municipio', NULL),
        if(bool_or(c.ciudad_municipio_nom IS DISTINCT FROM w.ciudad_municipio_nom), 'ciudad_municipio_nom', NULL),
        if(bool_or(c.edad IS DISTINCT FROM w.edad), 'edad', NULL),
        if(bool_or(c.unidad_medida IS DISTINCT FROM w.unidad_medida), 'unidad_medida', NULL),
        if(bool_or(c.sexo IS DISTINCT FROM w.sexo), 'sexo', NULL),
        if(bool_or(c.fuente_tipo_contagio IS DISTINCT FROM w.fuente_tipo_contagio), 'fuente_tipo_contagio', NULL),
        if(bool_or(c.ubicacion IS DISTINCT FROM w.ubicacion), 'ubicacion', NULL),
        if(bool_or(c.estado IS DISTINCT FROM w.estado), 'estado', NULL),
        if(bool_or(c.pais_viajo_1_cod IS DISTINCT FROM w.pais_viajo_1_cod), 'pais_viajo_1_cod', NULL),
        if(bool_or(c.pais_viajo_1_nom IS DISTINCT FROM w.pais_viajo_1_nom), 'pais_viajo_1_nom', NULL),
        if(bool_or(c.recuperado IS DISTINCT FROM w.recuperado), 'recuperado', NULL),
        if(bool_or(c.fecha_inicio_sintomas IS DISTINCT FROM w.fecha_inicio_sintomas), 'fecha_inicio_sintomas', NULL),
        if(bool_or(c.fecha_muerte IS DISTINCT FROM w.fecha_muerte), 'fecha_muerte', NULL),
        if(bool_or(c.fecha_diagnostico IS DISTINCT FROM w.fecha_diagnostico), 'fecha_diagnostico', NULL),
        if(bool_or(c.fecha_recuperado IS DISTINCT FROM w.fecha_recuperado), 'fecha_recuperado', NULL),
        if(bool_or(c.tipo_recuperacion IS DISTINCT FROM w.tipo_recuperacion), 'tipo_recuperacion', NULL),
        if(bool_or(c.per_etn_ IS DISTINCT FROM w.per_etn_), 'per_etn_', NULL),
        if(bool_or(c.nom_grupo_ IS DISTINCT FROM w.nom_grupo_), 'nom_grupo_', NULL)
    ) AS names
    FROM case_reports c JOIN winners w USING (id_de_caso)
    GROUP BY id_de_caso
)
SELECT id_de_caso, revision_id,
       CASE WHEN withdrawn THEN if(names IS NULL, 'ignored', 'removed')
            WHEN names IS NULL THEN 'added' WHEN names = '' THEN 'unchanged' ELSE 'changed' END AS change,
       CASE WHEN change = 'changed' THEN names END AS changed_columns
FROM winners LEFT JOIN differences USING (id_de_caso)
