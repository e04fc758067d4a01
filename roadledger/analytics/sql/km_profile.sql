WITH sites AS {site_figures}
SELECT site.*,
       (sum(other.accidents) FILTER (abs(other.num_km::BIGINT - site.num_km) <= 2))::BIGINT
           AS nearby_accidents,
       sum(other.accidents) FILTER (other.num_km <= site.num_km) / sum(other.accidents)
           AS running_share
FROM sites site
JOIN sites other USING (highway)
GROUP BY ALL
