-- The tickets detail view as defined above.
SELECT * FROM tickets
