-- Takes the place of clocks for the last eight weeks, each seeing only what was loaded by then.
SELECT TIMESTAMP '2026-05-04 12:00:00' - to_weeks(back::INTEGER) AS as_of, as_of AS loaded_by
FROM range(8) AS weeks(back)
