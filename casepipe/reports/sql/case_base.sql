-- The cases that have a diagnosis or a publication, with their principal date.
SELECT id_de_caso, coalesce(fecha_diagnostico, fecha_reporte_web)::DATE AS fecha, departamento_nom,
       ciudad_municipio_nom AS municipio_nom, sexo, edad, estado, recuperado, fecha_diagnostico, fecha_recuperado
FROM case_reports
WHERE fecha IS NOT NULL
