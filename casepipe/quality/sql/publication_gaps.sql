-- Days without publications that follow a fortnight whose mean promised at least ten cases for them.
WITH publications AS (
    SELECT fecha_reporte_web::DATE AS day, count(*) AS n FROM case_reports WHERE day IS NOT NULL GROUP BY day
), present AS (
    SELECT min(day) AS today FROM (
        FROM publications
        QUALIFY 100 * sum(n) OVER (ORDER BY day) >= 99 * sum(n) OVER ()
            AND coalesce(lead(day) OVER (ORDER BY day) - day > 60, true)
    )
), daily AS (
    SELECT regexp_replace(trim(departamento, ' '), '^([0-9])$', '0\1') AS departamento,
           fecha_reporte_web::DATE AS fecha, count(*) AS published
    FROM case_reports
    WHERE fecha_reporte_web::DATE <= (FROM present)
    GROUP BY ALL
), around AS (
    SELECT d.departamento, d.fecha,
           sum(o.published) FILTER (d.fecha - o.fecha BETWEEN 0 AND 13) AS fortnight,
           coalesce(min(o.fecha) FILTER (o.fecha > d.fecha) - 1, (FROM present)) AS last_day,
           arg_min(o.published, o.fecha) FILTER (o.fecha > d.fecha) AS cases_on_return
    FROM daily d JOIN daily o ON d.departamento IS NOT DISTINCT FROM o.departamento
    GROUP BY d.departamento, d.fecha
)
SELECT departamento, fecha + 1 AS first_day, last_day,
       (fortnight * (last_day - fecha))::DOUBLE / 14 AS expected_cases, cases_on_return
FROM around
WHERE expected_cases >= 10
