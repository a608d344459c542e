-- Per game session: respondent, scenarios, rows, completeness and time range.
SELECT ExtendedSessionID, max(UserID) AS UserID, count(DISTINCT ResponseID) AS scenarios, count(*) AS rows, count(DISTINCT ResponseID) >= 13 AS complete, min(submitted_at) AS first_at, max(submitted_at) AS last_at FROM responses GROUP BY ExtendedSessionID
