SELECT event_id, event_time, action_name FROM audit_events
WHERE event_time >= (SELECT max(event_time) - INTERVAL 15 MINUTE FROM audit_events)
