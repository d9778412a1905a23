-- The trusted rows. Passing through CSV turns empty text into null.
WITH raw_cases AS (
    SELECT * REPLACE (
        nullif(departamento, '') AS departamento, nullif(departamento_nom, '') AS departamento_nom,
        nullif(ciudad_municipio, '') AS ciudad_municipio, nullif(ciudad_municipio_nom, '') AS ciudad_municipio_nom,
        nullif(sexo, '') AS sexo, nullif(fuente_tipo_contagio, '') AS fuente_tipo_contagio,
        nullif(ubicacion, '') AS ubicacion, nullif(estado, '') AS estado,
        nullif(pais_viajo_1_cod, '') AS pais_viajo_1_cod, nullif(pais_viajo_1_nom, '') AS pais_viajo_1_nom,
        nullif(recuperado, '') AS recuperado, nullif(tipo_recuperacion, '') AS tipo_recuperacion,
        nullif(per_etn_, '') AS per_etn_, nullif(nom_grupo_, '') AS nom_grupo_
    )
    FROM case_reports
), raw_population AS (
    SELECT nullif(codigo_departamento, '') AS codigo_departamento, nullif(departamento, '') AS departamento, poblacion
    FROM population
)
SELECT id_de_caso, fecha_reporte_web, fecha_reporte_web::DATE AS fecha_reporte_web_date, fecha_de_notificaci_n,
       year(fecha_reporte_web)::INT AS anio, month(fecha_reporte_web)::INT AS mes, day(fecha_reporte_web)::INT AS dia,
       c.departamento AS codigo_divipola_departamento, departamento_nom,
       ciudad_municipio AS codigo_divipola_municipio, ciudad_municipio_nom AS nombre_municipio, edad, unidad_medida,
       sexo, fuente_tipo_contagio, ubicacion, estado, pais_viajo_1_cod, pais_viajo_1_nom, recuperado,
       fecha_inicio_sintomas, fecha_muerte, fecha_diagnostico, fecha_recuperado, tipo_recuperacion, per_etn_,
       nom_grupo_,
       codigo_departamento, p.departamento AS departamento_nombre_normalizado, poblacion
FROM raw_cases c LEFT JOIN raw_population p ON c.departamento = p.codigo_departamento
