-- The ten states with most active customers.
SELECT * FROM ${active_states} ORDER BY qtd_clientes DESC, estado NULLS FIRST LIMIT 10
