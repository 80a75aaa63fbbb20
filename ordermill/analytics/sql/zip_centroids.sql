SELECT
    zip_prefix,
    z.lat,
    z.lng,
    count(*) AS point_count,
    count(*) FILTER (50 < 2 * 6371 * asin(sqrt(least(
        1,
        sin(radians(p.lat - z.lat) / 2) ^ 2
        + cos(radians(p.lat)) * cos(radians(z.lat)) * sin(radians(p.lng - z.lng) / 2) ^ 2
    )))) AS stray_count
FROM zip_points p JOIN zip_places z USING (zip_prefix)
GROUP BY ALL
