WITH placed AS (
    SELECT order_id, locality_id, address,
        nullif(lower(regexp_replace(trim(address, ' '), ' +', ' ', 'g')), '') AS address_key
    FROM shipments s
    WHERE EXISTS (SELECT 1 FROM localities l WHERE l.id = s.locality_id)
), tallies AS (
    SELECT address_key, locality_id, count(*) AS votes,
        (sum(count(*)) OVER (PARTITION BY address_key))::BIGINT AS all_votes
    FROM placed
    GROUP BY address_key, locality_id
)
SELECT p.order_id, p.locality_id, p.address, t.locality_id AS proposed_locality_id,
    t.votes, t.all_votes
FROM placed p
JOIN tallies t ON t.address_key = p.address_key AND t.locality_id <> p.locality_id
WHERE t.votes * 100 >= t.all_votes * 75
