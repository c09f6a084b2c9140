SELECT
    plant_id,
    fuel_type,
    sum(if(month = 1, mean_mwh, 0))::BIGINT AS jan_mwh,
    sum(if(month = 2, mean_mwh, 0))::BIGINT AS feb_mwh,
    sum(if(month = 3, mean_mwh, 0))::BIGINT AS mar_mwh,
    sum(if(month = 4, mean_mwh, 0))::BIGINT AS apr_mwh,
    sum(if(month = 5, mean_mwh, 0))::BIGINT AS may_mwh,
    sum(if(month = 6, mean_mwh, 0))::BIGINT AS jun_mwh,
    sum(if(month = 7, mean_mwh, 0))::BIGINT AS jul_mwh,
    sum(if(month = 8, mean_mwh, 0))::BIGINT AS aug_mwh,
    sum(if(month = 9, mean_mwh, 0))::BIGINT AS sep_mwh,
    sum(if(month = 10, mean_mwh, 0))::BIGINT AS oct_mwh,
    sum(if(month = 11, mean_mwh, 0))::BIGINT AS nov_mwh,
    sum(if(month = 12, mean_mwh, 0))::BIGINT AS dec_mwh,
    round_even(sum(mean_mwh) / 100, 0) / 10 AS annual_avg_gwh,
    plant_rank
FROM listed_plants
JOIN seasonal_means USING (plant_id)
GROUP BY ALL
