-- Each day's new hospital cases per municipality name, against the beds in force on that day.
WITH dated AS (
    SELECT *, coalesce(fecha_diagnostico, fecha_reporte_web)::DATE AS fecha FROM case_reports WHERE fecha IS NOT NULL
), admissions AS (
    SELECT translate(upper(trim(ciudad_municipio_nom, ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') AS name_key, fecha,
           count(*) AS hospital_cases
    FROM dated
    WHERE upper(trim(ubicacion, ' ')) IN ('HOSPITAL', 'HOSPITAL UCI') AND name_key IS NOT NULL
    GROUP BY ALL
), in_force AS (
    SELECT a.*, if(u.update_id IS NULL, c.camas, u.camas) AS beds
    FROM admissions a
    LEFT JOIN capacity c ON name_key = translate(upper(trim(c.municipio, ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN')
    LEFT JOIN capacity_updates u ON u.id_municipio = c.id_municipio AND u.updated_at::DATE <= fecha
    QUALIFY row_number() OVER (PARTITION BY name_key, fecha, c.id_municipio
                               ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT name_key, fecha, hospital_cases, max(beds) AS camas,
       CASE WHEN camas > 0 THEN 100 * hospital_cases / camas END AS cases_per_100_beds
FROM in_force
GROUP BY name_key, fecha, hospital_cases
