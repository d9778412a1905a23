-- Each municipality's latest bed update, else its capacity row.
WITH latest AS (
    SELECT * FROM capacity_updates
    QUALIFY row_number() OVER (PARTITION BY id_municipio ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT u.id_municipio, u.municipio, u.camas, u.camas_uci, u.updated_at,
       CASE WHEN c.id_municipio IS NULL THEN 'inserted'
            WHEN u.municipio IS DISTINCT FROM c.municipio OR u.camas IS DISTINCT FROM c.camas
                 OR u.camas_uci IS DISTINCT FROM c.camas_uci THEN 'updated'
            ELSE 'unchanged' END AS action
FROM latest u LEFT JOIN capacity c ON u.id_municipio = c.id_municipio
UNION ALL
SELECT id_municipio, municipio, camas, camas_uci, NULL, 'unchanged' FROM capacity ANTI JOIN latest USING (id_municipio)
