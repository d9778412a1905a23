-- Each case's winning revision, unless it is a withdrawal.
WITH winners AS (
    SELECT * FROM case_revisions
    QUALIFY row_number() OVER (PARTITION BY id_de_caso ORDER BY published_at DESC, revision_id DESC) = 1
)
SELECT id_de_caso, revision_id, published_at, departamento, ciudad_municipio, estado, ubicacion, recuperado,
       fecha_muerte, fecha_recuperado
FROM winners
WHERE NOT withdrawn
