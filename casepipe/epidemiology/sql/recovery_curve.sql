-- The shares still ill and recovered by each day after diagnosis, with death as a competing outcome.
WITH coded AS (
    SELECT * REPLACE (
        regexp_replace(trim(departamento, ' '), '^([0-9])$', '0\1') AS departamento
    )
    FROM case_reports
), endings AS (
    SELECT departamento,
           coalesce(fecha_muerte, fecha_recuperado, max(fecha_reporte_web) OVER ())::DATE
               - fecha_diagnostico::DATE AS day,
           CASE WHEN fecha_muerte IS NOT NULL THEN 'died' WHEN fecha_recuperado IS NOT NULL THEN 'recovered'
                ELSE 'censored' END AS ending
    FROM coded
), counted AS (
    SELECT departamento, day::INT AS day,
           (sum(count(*)) OVER (PARTITION BY departamento ORDER BY day DESC))::BIGINT AS at_risk,
           count(*) FILTER (ending = 'recovered') AS recovered, count(*) FILTER (ending = 'died') AS died,
           count(*) FILTER (ending = 'censored') AS censored
    FROM endings
    WHERE day >= 0
    GROUP BY departamento, day
), surviving AS (
    SELECT *, product((at_risk - recovered - died) / at_risk) OVER so_far AS still_ill,
           product((at_risk - recovered - died) / at_risk)
               OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ill_before
    FROM counted
    WINDOW so_far AS (PARTITION BY departamento ORDER BY day)
)
SELECT * EXCLUDE ill_before,
       sum(recovered / at_risk * coalesce(ill_before, 1))
           OVER (PARTITION BY departamento ORDER BY day) AS recovered_share
FROM surviving
