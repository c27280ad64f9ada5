SELECT request_id, meter_id, created_at IS NOT NULL AS found, meters.meter_name, created_at
FROM meter_requests LEFT JOIN meters USING (meter_id)
WHERE op IN ('rename', 'delete')
