SELECT state_hash, expires_at, requester, used_at
FROM stored_states
WHERE (
    used_at < TIMESTAMP '2025-11-01' OR (used_at IS NULL AND expires_at < TIMESTAMP '2025-11-01')
) IS NOT TRUE
