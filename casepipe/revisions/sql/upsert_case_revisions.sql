-- The cases without revisions, and the winning revisions that are not withdrawals.
WITH winners AS (
    SELECT * FROM case_revisions
    QUALIFY row_number() OVER (PARTITION BY id_de_caso ORDER BY published_at DESC, revision_id DESC) = 1
)
SELECT *, NULL::BIGINT AS revision_id FROM case_reports ANTI JOIN winners USING (id_de_caso)
UNION ALL BY NAME
SELECT * EXCLUDE (published_at, received_at, withdrawn) FROM winners WHERE NOT withdrawn
