-- Runs of equal bed figures per municipality, starting from its row in the capacity table.
WITH changes AS (
    SELECT id_municipio, updated_at, update_id, camas, camas_uci FROM capacity_updates
    UNION SELECT id_municipio, NULL, NULL, camas, camas_uci FROM capacity
), marked AS (
    SELECT *, row_number() OVER in_order = 1
              OR camas IS DISTINCT FROM lag(camas) OVER in_order
              OR camas_uci IS DISTINCT FROM lag(camas_uci) OVER in_order AS opens
    FROM changes
    WINDOW in_order AS (PARTITION BY id_municipio ORDER BY updated_at NULLS FIRST, update_id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY id_municipio ORDER BY updated_at NULLS FIRST, update_id) AS run
    FROM marked
), runs AS (
    SELECT id_municipio, run::INT AS version, camas, camas_uci,
           min(updated_at) FILTER (opens) AS valid_from, count(update_id) AS updates
    FROM numbered
    GROUP BY ALL
)
SELECT id_municipio, version, camas, camas_uci, valid_from,
       lead(valid_from) OVER (PARTITION BY id_municipio ORDER BY version) AS valid_to, updates
FROM runs
