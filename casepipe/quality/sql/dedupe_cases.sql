-- The row of each case that was published last, with the number of its rows and of its different rows.
WITH versions AS (
    SELECT *, count(*) AS n FROM case_reports GROUP BY ALL
)
SELECT * EXCLUDE n, (sum(n) OVER same_case)::BIGINT AS copies, count(*) OVER same_case AS versions
FROM versions
WINDOW same_case AS (PARTITION BY id_de_caso)
QUALIFY row_number() OVER (
    PARTITION BY id_de_caso
    ORDER BY fecha_reporte_web DESC NULLS LAST, fecha_de_notificaci_n DESC NULLS LAST, departamento DESC NULLS LAST,
             departamento_nom DESC NULLS LAST, ciudad_municipio DESC NULLS LAST, ciudad_municipio_nom DESC NULLS LAST,
             edad DESC NULLS LAST, unidad_medida DESC NULLS LAST, sexo DESC NULLS LAST,
             fuente_tipo_contagio DESC NULLS LAST, ubicacion DESC NULLS LAST, estado DESC NULLS LAST,
             pais_viajo_1_cod DESC NULLS LAST, pais_viajo_1_nom DESC NULLS LAST, recuperado DESC NULLS LAST,
             fecha_inicio_sintomas DESC NULLS LAST, fecha_muerte DESC NULLS LAST, fecha_diagnostico DESC NULLS LAST,
             fecha_recuperado DESC NULLS LAST, tipo_recuperacion DESC NULLS LAST, per_etn_ DESC NULLS LAST,
             nom_grupo_ DESC NULLS LAST
) = 1
