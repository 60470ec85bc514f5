WITH keyed AS (
    SELECT order_id, locality_id, address,
        nullif(lower(regexp_replace(trim(address, ' '), ' +', ' ', 'g')), '') AS address_key,
        EXISTS (SELECT 1 FROM localities l WHERE l.id = s.locality_id) AS placed
    FROM shipments s
), tallies AS (
    SELECT address_key, locality_id, count(*) AS votes
    FROM keyed
    WHERE placed
    GROUP BY address_key, locality_id
), elected AS (
    SELECT *, (sum(votes) OVER (PARTITION BY address_key))::BIGINT AS all_votes
    FROM tallies
    QUALIFY row_number() OVER (PARTITION BY address_key ORDER BY votes DESC, locality_id) = 1
)
SELECT k.order_id, k.locality_id, k.address, e.locality_id AS proposed_locality_id,
    coalesce(e.votes, 0) AS votes, coalesce(e.all_votes, 0) AS all_votes
FROM keyed k
LEFT JOIN elected e ON e.address_key = k.address_key
WHERE NOT k.placed
