WITH used AS (
    SELECT DISTINCT c.id, s.locality_id,
        nullif(lower(regexp_replace(trim(s.address, ' '), ' +', ' ', 'g')), '') AS address
    FROM shipments s
    JOIN sales_orders o ON o.id = s.order_id
    JOIN customers c ON c.id = o.customer_id
), named AS (
    SELECT DISTINCT id,
        nullif(lower(regexp_replace(trim(given_names, ' '), ' +', ' ', 'g')), '') || ' '
            || nullif(lower(regexp_replace(trim(surnames, ' '), ' +', ' ', 'g')), '') AS name
    FROM customers
), neighbours AS (
    SELECT a.id AS customer_a, b.id AS customer_b, count(*) AS shared_destinations
    FROM used a
    JOIN used b ON b.locality_id = a.locality_id AND b.address = a.address AND a.id < b.id
    GROUP BY a.id, b.id
), spelled AS (
    SELECT n.*, string_split(a.name, '') AS one, string_split(b.name, '') AS other,
        list_sort(list_distinct(string_split(a.name || b.name, ''))) AS letters
    FROM neighbours n
    JOIN named a ON a.id = n.customer_a
    JOIN named b ON b.id = n.customer_b
    WHERE a.name IS NOT NULL AND b.name IS NOT NULL
)
-- DuckDB measures edit distance in bytes, so each letter of a pair is given a one-byte code.
SELECT customer_a, customer_b,
    min(levenshtein(
        array_to_string([chr(list_position(letters, letter)) FOR letter IN one], ''),
        array_to_string([chr(list_position(letters, letter)) FOR letter IN other], '')
    ))::INTEGER AS name_distance,
    shared_destinations
FROM spelled
GROUP BY customer_a, customer_b, shared_destinations
HAVING name_distance <= 2
