-- Quantiles of the days from diagnosis to recovery and to death, per department and for the country.
WITH coded AS (
    SELECT * REPLACE (
        regexp_replace(trim(departamento, ' '), '^([0-9])$', '0\1') AS departamento
    )
    FROM case_reports
), durations(outcome, departamento, duration) AS (
    SELECT 'recovery', departamento, fecha_recuperado::DATE - fecha_diagnostico::DATE FROM coded
    UNION ALL SELECT 'death', departamento, fecha_muerte::DATE - fecha_diagnostico::DATE FROM coded
), listed AS (
    SELECT outcome, if(grouping(departamento) = 0, 'department', 'country') AS level, departamento,
           list_sort(list(duration)) AS ascending
    FROM durations
    WHERE duration IS NOT NULL
    GROUP BY outcome, ROLLUP (departamento)
)
SELECT outcome, level, departamento, percent, len(ascending) AS n_registros,
       ascending[(n_registros * percent + 99) // 100]::INT AS days
FROM (SELECT *, unnest([25, 50, 75, 95, 99]) AS percent FROM listed)
