SELECT photo_id, row_number() OVER (ORDER BY photo_id) AS position,
       if(position <= 85 * count(*) OVER () // 100, 'train', 'val') AS split_name, label
FROM pet_photos WHERE height > 0 AND width > 0 AND octet_length(pixels) = 3 * height::HUGEINT * width
