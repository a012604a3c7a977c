-- Queue records of 2024-03-10..12 under the whole-day rule, flagged for the midnight rule.
SELECT callid, "timestamp", true AS whole_day,
       "timestamp" <= TIMESTAMP '2024-03-12 00:00:00' AS midnight
FROM queue_calls
WHERE "timestamp" >= TIMESTAMP '2024-03-10 00:00:00'
  AND "timestamp" < TIMESTAMP '2024-03-13 00:00:00'
