-- The rows and cases that fail each validation rule.
WITH checked AS (
    SELECT id_de_caso, list_distinct([
        CASE WHEN fecha_diagnostico IS NULL AND fecha_reporte_web IS NULL THEN 'undated' END,
        CASE WHEN count(*) OVER (PARTITION BY id_de_caso) > 1 THEN 'repeated_id' END,
        CASE WHEN edad IS NULL OR edad < 0 OR edad > 120 THEN 'bad_age' END,
        CASE WHEN sexo IS NULL OR sexo NOT IN ('F', 'M') THEN 'bad_sex' END,
        CASE WHEN (departamento IN (SELECT codigo_departamento FROM population)) IS NOT TRUE
             THEN 'unknown_department' END,
        CASE WHEN fecha_inicio_sintomas::DATE > fecha_diagnostico::DATE THEN 'onset_after_diagnosis' END,
        CASE WHEN fecha_recuperado::DATE < fecha_diagnostico::DATE THEN 'recovery_before_diagnosis' END,
        CASE WHEN estado = 'FALLECIDO' AND fecha_muerte IS NULL THEN 'death_without_date' END,
        CASE WHEN fecha_muerte IS NOT NULL AND fecha_recuperado IS NOT NULL THEN 'died_and_recovered' END
    ]) AS failed
    FROM case_reports
), failures AS (
    SELECT id_de_caso, unnest(list_append(failed, 'any')) AS rule FROM checked WHERE len(failed) > 0
), rules(rule) AS (
    VALUES ('undated'), ('repeated_id'), ('bad_age'), ('bad_sex'), ('unknown_department'), ('onset_after_diagnosis'),
           ('recovery_before_diagnosis'), ('death_without_date'), ('died_and_recovered'), ('any')
)
SELECT rule, count(id_de_caso) AS failed_rows, count(DISTINCT id_de_caso) AS failed_cases
FROM rules LEFT JOIN failures USING (rule)
GROUP BY rule
