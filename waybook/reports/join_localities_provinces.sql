SELECT l.id AS locality_id, l.name AS locality, p.id AS province_id, p.name AS province
FROM localities l
JOIN provinces p ON p.id = l.province_id
