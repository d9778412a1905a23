-- Cases, deaths and recoveries on their own dates, with running totals.
WITH dated AS (
    SELECT *, coalesce(fecha_diagnostico, fecha_reporte_web)::DATE AS fecha FROM case_reports WHERE fecha IS NOT NULL
), happenings(kind, fecha) AS (
    SELECT 'case', fecha FROM dated
    UNION ALL SELECT 'death', fecha_muerte::DATE FROM dated WHERE estado = 'FALLECIDO'
    UNION ALL SELECT 'recovery', fecha_recuperado::DATE FROM dated WHERE recuperado = 'RECUPERADO'
), daily AS (
    SELECT fecha, count(*) FILTER (kind = 'case') AS cases, count(*) FILTER (kind = 'death') AS deaths,
           count(*) FILTER (kind = 'recovery') AS recoveries
    FROM happenings
    WHERE fecha IS NOT NULL
    GROUP BY fecha
)
SELECT *, (sum(cases) OVER so_far)::BIGINT AS cumulative_cases, (sum(deaths) OVER so_far)::BIGINT AS cumulative_deaths,
       (sum(recoveries) OVER so_far)::BIGINT AS cumulative_recoveries,
       100 * cumulative_deaths / nullif(cumulative_cases, 0) AS fatality_pct
FROM daily
WINDOW so_far AS (ORDER BY fecha)
