-- Each ethnicity's fatality per department, against that of the department's other cases.
WITH coded AS (
    SELECT * REPLACE (
        regexp_replace(trim(departamento, ' '), '^([0-9])$', '0\1') AS departamento
    )
    FROM case_reports
), counted AS (
    SELECT departamento, per_etn_, count(*) AS casos_totales, count(*) FILTER (estado = 'FALLECIDO') AS fallecidos
    FROM coded
    GROUP BY ALL
)
SELECT *, 100 * fallecidos / casos_totales AS fatality_pct,
       fatality_pct / nullif(100 * sum(fallecidos) OVER rest / sum(casos_totales) OVER rest, 0) AS relative_risk
FROM counted
WINDOW rest AS (PARTITION BY departamento ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
