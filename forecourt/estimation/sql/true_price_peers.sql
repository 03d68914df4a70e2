-- By brute force, which only suits small tables.
SELECT country_code,
       row_number() OVER (PARTITION BY country_code ORDER BY distance, peer_code)::INTEGER AS peer_rank,
       peer_code, distance
FROM (SELECT own.country_code, peer.country_code AS peer_code,
             list_distance(own.profile, peer.profile) AS distance
      FROM country_profiles AS own JOIN country_profiles AS peer ON own.country_code <> peer.country_code)
QUALIFY peer_rank <= 5
