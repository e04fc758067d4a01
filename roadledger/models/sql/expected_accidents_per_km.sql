WITH counts AS (
    SELECT rodovia, km, ifnull(accidents, 0) AS accidents
    FROM {posts} post
    LEFT JOIN {site_figures} site ON highway = rodovia AND num_km = km
)
SELECT *, avg(accidents) OVER highway AS highway_mean,
       if(var_pop(accidents) OVER highway > highway_mean,
          highway_mean / var_pop(accidents) OVER highway, 1) AS weight,
       weight * highway_mean + (1 - weight) * accidents AS expected
FROM counts
WINDOW highway AS (PARTITION BY rodovia)
