-- Every case once for each population row of exactly its department code, or once without any.
SELECT id_de_caso,
       year(fecha_reporte_web)::INT AS anio, month(fecha_reporte_web)::INT AS mes, day(fecha_reporte_web)::INT AS dia,
       c.departamento AS codigo_divipola_departamento, ciudad_municipio_nom AS nombre_municipio, estado,
       p.departamento AS departamento_nombre_normalizado, poblacion
FROM case_reports c LEFT JOIN population p ON c.departamento = p.codigo_departamento
