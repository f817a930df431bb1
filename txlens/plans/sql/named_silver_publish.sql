SELECT *, $event_day AS event_day FROM silver_history
