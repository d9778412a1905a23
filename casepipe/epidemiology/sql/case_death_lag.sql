-- The correlation of each department's daily cases with its deaths 0 to 35 days later.
WITH dated AS (
    SELECT * REPLACE (
        regexp_replace(trim(departamento, ' '), '^([0-9])$', '0\1') AS departamento
    ), coalesce(fecha_diagnostico, fecha_reporte_web)::DATE AS fecha
    FROM case_reports
    WHERE fecha IS NOT NULL
), counts(departamento, day, cases, deaths) AS (
    SELECT departamento, fecha, 1, 0 FROM dated
    UNION ALL
    SELECT departamento, fecha_muerte::DATE, 0, 1
    FROM dated
    WHERE estado = 'FALLECIDO'
      AND fecha_muerte::DATE BETWEEN (SELECT min(fecha) FROM dated) AND (SELECT max(fecha) FROM dated)
    UNION ALL
    SELECT departamento, unnest((SELECT generate_series(min(fecha), max(fecha), INTERVAL 1 DAY) FROM dated))::DATE, 0, 0
    FROM (SELECT DISTINCT departamento FROM dated)
), series AS (
    SELECT departamento, day, sum(cases) AS cases, sum(deaths) AS deaths FROM counts GROUP BY ALL
)
SELECT s.departamento, lag_days, count(later.day) AS pairs,
       CASE WHEN count(DISTINCT later.deaths) > 1 AND count(DISTINCT s.cases) FILTER (later.day IS NOT NULL) > 1
            THEN corr(s.cases, later.deaths) END AS correlation
FROM (SELECT *, unnest(range(36))::INT AS lag_days FROM series) s
LEFT JOIN series later ON later.departamento IS NOT DISTINCT FROM s.departamento AND later.day = s.day + lag_days
GROUP BY s.departamento, lag_days
