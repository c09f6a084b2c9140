-- Each listed plant's mean plant-month per month of the year.
SELECT plant_id, month, round_even(sum(mwh) * 10 / (count(*) * 10), 0)::BIGINT AS mean_mwh
FROM registered_months
WHERE capacity_mw IS NOT NULL
GROUP BY ALL
