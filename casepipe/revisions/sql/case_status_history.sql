-- Each case's runs of consecutive revisions with the same status.
WITH states AS (
    SELECT DISTINCT id_de_caso, revision_id, published_at, withdrawn,
           CASE WHEN NOT withdrawn THEN upper(trim(estado, ' ')) END AS estado,
           CASE WHEN NOT withdrawn THEN upper(trim(ubicacion, ' ')) END AS ubicacion,
           CASE WHEN NOT withdrawn THEN upper(trim(recuperado, ' ')) END AS recuperado
    FROM case_revisions
), marked AS (
    SELECT *, [withdrawn::VARCHAR, estado, ubicacion, recuperado] AS state,
           state IS DISTINCT FROM lag(state) OVER (PARTITION BY id_de_caso ORDER BY published_at, revision_id) AS opens
    FROM states
), numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY id_de_caso ORDER BY published_at, revision_id))::INT AS version
    FROM marked
)
SELECT id_de_caso, version, withdrawn, estado, ubicacion, recuperado, min(published_at) AS valid_from,
       lead(min(published_at)) OVER (PARTITION BY id_de_caso ORDER BY version) AS valid_to, count(*) AS revisions
FROM numbered
GROUP BY id_de_caso, version, withdrawn, estado, ubicacion, recuperado
