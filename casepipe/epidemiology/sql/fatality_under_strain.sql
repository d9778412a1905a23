-- The fatality of cases that came on the day after an overload of intensive care, against their place's other cases.
WITH patients AS (
    SELECT *, coalesce(fecha_diagnostico, fecha_reporte_web)::DATE AS fecha,
           translate(upper(trim(ciudad_municipio_nom, ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') AS name_key,
           floor(edad / CASE unidad_medida WHEN 2 THEN 12 WHEN 3 THEN 365 ELSE 1 END)::INT AS years_old,
           CASE WHEN years_old BETWEEN 80 AND 120 THEN '80+'
                WHEN years_old BETWEEN 0 AND 79 THEN (years_old // 10 * 10) || '-' || (years_old // 10 * 10 + 9)
                ELSE 'unknown' END AS band
    FROM case_reports
    WHERE fecha IS NOT NULL
), beds AS (
    SELECT translate(upper(trim(municipio, ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') AS name_key, max(camas_uci) AS camas_uci
    FROM capacity
    GROUP BY ALL
), bed_days AS (
    SELECT name_key, coalesce(least(fecha_muerte, fecha_recuperado)::DATE, fecha + 21) AS closed_on,
           unnest(range(fecha, closed_on, INTERVAL 1 DAY)) AS day
    FROM patients
    WHERE upper(trim(ubicacion, ' ')) = 'HOSPITAL UCI'
), days_after AS (
    SELECT name_key, day::DATE + 1 AS fecha, true AS strained
    FROM bed_days JOIN beds USING (name_key)
    WHERE camas_uci >= 0
    GROUP BY name_key, day, camas_uci
    HAVING count(*) > camas_uci
), strata AS (
    SELECT band, count(*) AS n,
           count(strained) AS n1, count(strained) FILTER (estado = 'FALLECIDO') AS d1,
           n - n1 AS n0, count(*) FILTER (estado = 'FALLECIDO') - d1 AS d0
    FROM patients LEFT JOIN days_after USING (name_key, fecha)
    GROUP BY name_key, band
    HAVING n1 > 0 AND n0 > 0
)
SELECT coalesce(band, 'all') AS age_band, sum(n1)::BIGINT AS strained_cases, sum(d1)::BIGINT AS strained_deaths,
       sum(n0)::BIGINT AS other_cases, sum(d0)::BIGINT AS other_deaths,
       sum(d1 * n0 / n) / nullif(sum(d0 * n1 / n), 0) AS risk_ratio
FROM strata
GROUP BY ROLLUP (band)
HAVING count(*) > 0
