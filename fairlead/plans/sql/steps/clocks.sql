-- The time from which a run looks back, and the last load time that it sees.
SELECT TIMESTAMP '2026-05-04 12:00:00' AS as_of, TIMESTAMP 'infinity' AS loaded_by
