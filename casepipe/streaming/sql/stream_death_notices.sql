-- Publications of a case paired with the revisions that announce its death within 60 days.
SELECT DISTINCT r.revision_id, c.fecha_reporte_web, id_de_caso, r.published_at, r.fecha_muerte,
       (r.published_at::DATE - c.fecha_reporte_web::DATE)::INT AS days_to_notice
FROM case_reports c JOIN case_revisions r USING (id_de_caso)
WHERE NOT r.withdrawn AND r.estado = 'FALLECIDO'
  AND r.published_at BETWEEN c.fecha_reporte_web AND c.fecha_reporte_web + INTERVAL 1440 HOURS
