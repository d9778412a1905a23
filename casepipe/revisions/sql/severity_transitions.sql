-- Pairs of consecutive revisions of a case, by their two severities.
WITH states AS (
    SELECT DISTINCT id_de_caso, revision_id, published_at,
           CASE WHEN withdrawn THEN 'WITHDRAWN' ELSE upper(trim(estado, ' ')) END AS state
    FROM case_revisions
), steps AS (
    SELECT id_de_caso, state AS from_state, lead(state) OVER in_order AS to_state,
           (epoch_us(lead(published_at) OVER in_order) - epoch_us(published_at)) / 3.6e9 AS gap_hours
    FROM states
    WINDOW in_order AS (PARTITION BY id_de_caso ORDER BY published_at, revision_id)
)
SELECT from_state, to_state, count(*) AS transitions, count(DISTINCT id_de_caso) AS distinct_cases,
       count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS share, avg(gap_hours) AS mean_hours
FROM steps
WHERE gap_hours IS NOT NULL
GROUP BY from_state, to_state
