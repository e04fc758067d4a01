-- Incidents with a point and a post: the distance as reported, and under each common mistake.
WITH located AS (
    SELECT incident.*,
           list_transform(
               [[latitude, longitude], [longitude, latitude],
                [-latitude, longitude], [latitude, -longitude], [-latitude, -longitude]],
               lambda point: 2 * 6371 * asin(sqrt(least(1, abs(
                   sin(radians(lat - point[1]) / 2) ** 2
                   + cos(radians(lat)) * cos(radians(point[1]))
                     * sin(radians(lon - point[2]) / 2) ** 2
               ))))
           ) AS distances
    FROM {incidents} incident
    JOIN {posts} post ON rodovia = highway AND post.km = num_km
    WHERE has_point
)
SELECT *, distances[1] AS distance_km, distances[2] AS if_swapped,
       list_min(distances[3:]) AS if_negated
FROM located
