-- One request per (user, device, event time text).
SELECT * FROM web_events
QUALIFY row_number() OVER (PARTITION BY user_id, device_id, event_time
                           ORDER BY url ASC NULLS LAST, referrer ASC NULLS LAST,
                                    host ASC NULLS LAST) = 1
