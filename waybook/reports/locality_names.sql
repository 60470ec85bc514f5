SELECT id, name AS locality FROM localities
