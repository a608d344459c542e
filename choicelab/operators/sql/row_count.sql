-- Rows of the responses table.
SELECT count(*) AS rows FROM responses
