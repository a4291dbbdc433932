-- Distinct operating-system events with a message from a database-related provider.
SELECT DISTINCT server, event_at, provider, message FROM ${event_log_load}
WHERE provider ILIKE '%SQL%' AND message IS NOT NULL
