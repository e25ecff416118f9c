SELECT DISTINCT event_id, event_time, detail.object.key AS object_key, detail.object.size AS size
FROM storage_events
WHERE event_source = 'object_store' AND detail_type = 'Object Created'
    AND detail.bucket.name = 'title-lake'
