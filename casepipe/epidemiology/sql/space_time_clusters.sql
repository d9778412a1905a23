-- Per municipality, the run of up to eight weeks with the highest Poisson likelihood ratio, if that reaches e^12.
WITH weekly AS (
    SELECT regexp_replace(trim(ciudad_municipio, ' '), '^([0-9]{4})$', '0\1') AS place,
           date_trunc('week', coalesce(fecha_diagnostico, fecha_reporte_web))::DATE AS monday, count(*) AS cases
    FROM case_reports
    WHERE place IS NOT NULL AND monday IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT a.place, a.monday AS first_week, b.monday AS last_week
    FROM weekly a JOIN weekly b ON a.place = b.place AND b.monday - a.monday BETWEEN 0 AND 49
), counted AS (
    SELECT *, (SELECT sum(cases) FROM weekly)::BIGINT AS everywhere,
           (SELECT sum(cases) FROM weekly w WHERE w.place = r.place)::BIGINT AS in_place,
           (SELECT sum(cases) FROM weekly WHERE monday BETWEEN first_week AND last_week)::BIGINT AS in_weeks,
           (SELECT sum(cases) FROM weekly w
            WHERE w.place = r.place AND monday BETWEEN first_week AND last_week)::BIGINT AS observed
    FROM runs r
), scored AS (
    SELECT *, in_place * (in_weeks / everywhere) AS expected, everywhere - observed AS others,
           observed * ln(observed / expected)
               + CASE WHEN others > 0 THEN others * ln(others / (everywhere - expected)) ELSE 0 END AS log_likelihood
    FROM counted
)
SELECT place AS ciudad_municipio, first_week, last_week, observed AS observed_cases, expected AS expected_cases,
       log_likelihood
FROM scored
WHERE observed > expected AND log_likelihood >= 12
QUALIFY row_number() OVER (PARTITION BY place ORDER BY log_likelihood DESC, first_week, last_week) = 1
