WITH faults AS (
    SELECT state_hash, 'hash_length' AS fault FROM stored_states WHERE length(state_hash) != 64
    UNION ALL
    SELECT state_hash, 'no_expiry' FROM stored_states WHERE expires_at IS NULL
    UNION ALL
    SELECT state_hash, 'used_after_expiry' FROM stored_states WHERE used_at >= expires_at
    UNION ALL
    SELECT state_hash, 'requester_length' FROM stored_states WHERE length(requester) > 255
    UNION ALL
    SELECT
        state_hash,
        CASE
            WHEN regexp_full_match(coalesce(code_verifier, ''), '[\s\pZ]*') THEN 'verifier_empty'
            WHEN length(code_verifier) NOT BETWEEN 43 AND 128 THEN 'verifier_length'
            WHEN regexp_matches(code_verifier, '[^A-Za-z0-9._~-]') THEN 'verifier_charset'
        END
    FROM stored_states
)
SELECT * FROM faults WHERE fault IS NOT NULL
