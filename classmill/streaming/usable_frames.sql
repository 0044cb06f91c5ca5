-- Each frame whose bytes fit its size, once.
SELECT DISTINCT camera_id, frame_id, app, captured_at, height, width
FROM camera_frames WHERE height > 0 AND width > 0 AND octet_length(pixels) = 4 * height::HUGEINT * width
