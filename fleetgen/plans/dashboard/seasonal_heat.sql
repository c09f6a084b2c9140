SELECT plant_id, month, mean_mwh, if(low = high, 1, (mean_mwh - low) / (high - low)) AS heat
FROM (
    SELECT
        *,
        min(mean_mwh) OVER (PARTITION BY month) AS low,
        max(mean_mwh) OVER (PARTITION BY month) AS high
    FROM seasonal_means
    WHERE mean_mwh > 0
)
