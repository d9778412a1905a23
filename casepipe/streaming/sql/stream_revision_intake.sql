-- Each revision once, with its delay and the table that it belongs in.
SELECT DISTINCT revision_id, id_de_caso, published_at,
       floor((epoch_us(received_at) - epoch_us(published_at)) / 1e6)::BIGINT AS delay_seconds,
       if(delay_seconds > 172800, 'late', 'on_time') AS route
FROM case_revisions
