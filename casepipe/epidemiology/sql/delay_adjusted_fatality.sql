-- Deaths over cases, each case weighted by the share of mature deaths that came within its days since diagnosis.
WITH publications AS (
    SELECT fecha_reporte_web::DATE AS day, count(*) AS n FROM case_reports WHERE day IS NOT NULL GROUP BY day
), present AS (
    SELECT min(day) AS today FROM (
        FROM publications
        QUALIFY 100 * sum(n) OVER (ORDER BY day) >= 99 * sum(n) OVER ()
            AND coalesce(lead(day) OVER (ORDER BY day) - day > 60, true)
    )
), diagnosed AS (
    SELECT regexp_replace(trim(departamento, ' '), '^([0-9])$', '0\1') AS departamento,
           strftime(fecha_diagnostico, '%Y-%m') AS anio_mes, estado = 'FALLECIDO' AS died,
           (FROM present) - fecha_diagnostico::DATE AS elapsed,
           fecha_muerte::DATE - fecha_diagnostico::DATE AS delay
    FROM case_reports
), shares AS (
    SELECT elapsed, (SELECT avg((least(m.delay, 90) <= e.elapsed)::INT) FROM diagnosed m
                     WHERE m.died AND m.delay >= 0 AND m.elapsed >= 90) AS share
    FROM (SELECT DISTINCT elapsed FROM diagnosed WHERE elapsed >= 0) e
)
SELECT anio_mes, departamento, count(*) AS casos_totales, count(*) FILTER (died) AS fallecidos,
       sum(share) AS resolved_cases, 100 * fallecidos / casos_totales AS fatality_pct,
       100 * fallecidos / nullif(resolved_cases, 0) AS adjusted_fatality_pct
FROM diagnosed JOIN shares USING (elapsed)
GROUP BY anio_mes, departamento
