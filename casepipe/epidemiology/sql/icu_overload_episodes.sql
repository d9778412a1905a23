-- Runs of consecutive days with more intensive-care cases than intensive-care beds.
WITH dated AS (
    SELECT *, coalesce(fecha_diagnostico, fecha_reporte_web)::DATE AS fecha FROM case_reports WHERE fecha IS NOT NULL
), beds AS (
    SELECT translate(upper(trim(municipio, ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') AS name_key,
           max(camas) AS camas, max(camas_uci) AS camas_uci
    FROM capacity
    GROUP BY ALL
), stays AS (
    SELECT translate(upper(trim(ciudad_municipio_nom, ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') AS name_key, fecha,
           coalesce(least(fecha_muerte::DATE, fecha_recuperado::DATE), fecha + 21) AS closed_on
    FROM dated
    WHERE upper(trim(ubicacion, ' ')) = 'HOSPITAL UCI'
), overloaded AS (
    SELECT name_key, day, camas_uci, count(*) AS need,
           day - (row_number() OVER (PARTITION BY name_key ORDER BY day))::INT AS episode
    FROM (SELECT name_key, unnest(generate_series(fecha, closed_on - 1, INTERVAL 1 DAY))::DATE AS day FROM stays)
    JOIN beds USING (name_key)
    WHERE camas_uci >= 0
    GROUP BY name_key, day, camas_uci
    HAVING need > camas_uci
)
SELECT name_key, min(day) AS first_day, max(day) AS last_day, camas_uci, max(need) AS peak_cases,
       sum(need - camas_uci)::BIGINT AS excess_bed_days
FROM overloaded
GROUP BY name_key, episode, camas_uci
