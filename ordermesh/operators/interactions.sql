-- The interactions detail view as defined above.
SELECT * FROM interactions
