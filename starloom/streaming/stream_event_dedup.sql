SELECT DISTINCT user_id, event_type, timestamp, event_data FROM user_events
