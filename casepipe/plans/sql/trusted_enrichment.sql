-- Cases with their day of publication and each population row of exactly their department code.
SELECT id_de_caso, fecha_reporte_web, fecha_reporte_web::DATE AS fecha_reporte_web_date, fecha_de_notificaci_n,
       year(fecha_reporte_web)::INT AS anio, month(fecha_reporte_web)::INT AS mes, day(fecha_reporte_web)::INT AS dia,
       c.departamento AS codigo_divipola_departamento, departamento_nom,
       ciudad_municipio AS codigo_divipola_municipio, ciudad_municipio_nom AS nombre_municipio, edad, unidad_medida,
       sexo, fuente_tipo_contagio, ubicacion, estado, pais_viajo_1_cod, pais_viajo_1_nom, recuperado,
       fecha_inicio_sintomas, fecha_muerte, fecha_diagnostico, fecha_recuperado, tipo_recuperacion, per_etn_,
       nom_grupo_,
       codigo_departamento, p.departamento AS departamento_nombre_normalizado, poblacion
FROM case_reports c LEFT JOIN population p ON c.departamento = p.codigo_departamento
