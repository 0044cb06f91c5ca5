SELECT camera_id,
       time_bucket(INTERVAL 150 MILLISECONDS, captured_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS tick_start,
       first(frame_id ORDER BY captured_at DESC, frame_id DESC) AS frame_id, count(*) - 1 AS skipped
FROM $usable_frames WHERE app = 'pets' GROUP BY camera_id, tick_start
