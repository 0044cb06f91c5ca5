SELECT * FROM $usable_frames
QUALIFY row_number() OVER (PARTITION BY camera_id ORDER BY captured_at DESC, frame_id DESC) = 1
