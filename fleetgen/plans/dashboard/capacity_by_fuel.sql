SELECT
    fuel_type,
    count(*) AS n_plants,
    count(*) FILTER (coalesce(capacity_mw, 0) <= 0) AS n_unrated,
    count(owned_to) AS n_sold,
    coalesce(sum(capacity_mw), 0)::DOUBLE AS installed_mw,
    coalesce(sum(capacity_mw) FILTER (owned_to IS NOT NULL), 0)::DOUBLE AS sold_mw
FROM plants
GROUP BY fuel_type
