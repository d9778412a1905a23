-- The data records that fit their header and have a case number, as typed rows.
WITH texts AS (
    SELECT *, CASE WHEN record_no = 0 AND record_text[1] = chr(65279) THEN record_text[2:] ELSE record_text END AS text
    FROM case_csv_records
), records AS (
    SELECT *,
           CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",\r\n]*),)*') THEN [
               CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS fields
    FROM texts
), headers AS (
    SELECT file_id, [lower(trim(field, ' ')) FOR field IN fields] AS names FROM records WHERE record_no = 0
), picked AS (
    SELECT record_id,
           nullif(fields[list_position(names, 'id_de_caso')], '') AS id_de_caso,
           nullif(fields[list_position(names, 'fecha_reporte_web')], '') AS fecha_reporte_web,
           nullif(fields[list_position(names, 'fecha_de_notificaci_n')], '') AS fecha_de_notificaci_n,
           nullif(fields[list_position(names, 'departamento')], '') AS departamento,
           nullif(fields[list_position(names, 'departamento_nom')], '') AS departamento_nom,
           nullif(fields[list_position(names, 'ciudad_municipio')], '') AS ciudad_municipio,
           nullif(fields[list_position(names, 'ciudad_municipio_nom')], '') AS ciudad_municipio_nom,
           nullif(fields[list_position(names, 'edad')], '') AS edad,
           nullif(fields[list_position(names, 'unidad_medida')], '') AS unidad_medida,
           nullif(fields[list_position(names, 'sexo')], '') AS sexo,
           nullif(fields[list_position(names, 'fuente_tipo_contagio')], '') AS fuente_tipo_contagio,
           nullif(fields[list_position(names, 'ubicacion')], '') AS ubicacion,
           nullif(fields[list_position(names, 'estado')], '') AS estado,
           nullif(fields[list_position(names, 'pais_viajo_1_cod')], '') AS pais_viajo_1_cod,
           nullif(fields[list_position(names, 'pais_viajo_1_nom')], '') AS pais_viajo_1_nom,
           nullif(fields[list_position(names, 'recuperado')], '') AS recuperado,
           nullif(fields[list_position(names, 'fecha_inicio_sintomas')], '') AS fecha_inicio_sintomas,
           nullif(fields[list_position(names, 'fecha_muerte')], '') AS fecha_muerte,
           nullif(fields[list_position(names, 'fecha_diagnostico')], '') AS fecha_diagnostico,
           nullif(fields[list_position(names, 'fecha_recuperado')], '') AS fecha_recuperado,
           nullif(fields[list_position(names, 'tipo_recuperacion')], '') AS tipo_recuperacion,
           nullif(fields[list_position(names, 'per_etn_')], '') AS per_etn_,
           nullif(fields[list_position(names, 'nom_grupo_')], '') AS nom_grupo_
    FROM records JOIN headers USING (file_id)
    WHERE record_no <> 0 AND len(fields) = len(names)
), typed AS (
    SELECT COLUMNS(lambda name: name NOT LIKE 'fecha%' AND name NOT IN ('id_de_caso', 'edad', 'unidad_medida')),
           try_cast(regexp_extract(id_de_caso, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS id_de_caso,
           try_cast(regexp_extract(COLUMNS(['edad', 'unidad_medida']), '^ *([+-]?[0-9]+) *$', 1) AS INT),
           try_strptime(
               regexp_extract(
                   COLUMNS('^fecha'),
                   '^ *(\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d\.\d{3}| \d\d:\d\d:\d\d)|\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d) *$',
                   1),
               ['%Y-%m-%dT%H:%M:%S.%g', '%Y-%m-%d %H:%M:%S', '%d/%m/%Y %H:%M:%S'])::TIMESTAMPTZ
    FROM picked
)
SELECT record_id, id_de_caso, fecha_reporte_web, fecha_de_notificaci_n, departamento, departamento_nom,
       ciudad_municipio, ciudad_municipio_nom, edad, unidad_medida, sexo, fuente_tipo_contagio, ubicacion, estado,
       pais_viajo_1_cod, pais_viajo_1_nom, recuperado, fecha_inicio_sintomas, fecha_muerte, fecha_diagnostico,
       fecha_recuperado, tipo_recuperacion, per_etn_, nom_grupo_
FROM typed
WHERE id_de_caso IS NOT NULL
