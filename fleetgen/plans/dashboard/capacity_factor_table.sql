SELECT
    plant_rank,
    plant_name,
    fuel_type,
    capacity_mw::DOUBLE AS capacity_mw,
    string_agg(year, '|' ORDER BY year) || '|Avg ' || min(year) || '-' || right(max(year)::TEXT, 2)
        AS headings,
    string_agg(coalesce(cf_pct::BIGINT::VARCHAR, ''), '|' ORDER BY year)
        || '|' || coalesce(round_even(sum(cf_pct) / count(*), 0)::BIGINT::VARCHAR, '') AS cf_pcts
FROM listed_plants
JOIN yearly_factors USING (plant_id)
GROUP BY ALL
